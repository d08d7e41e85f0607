"""Small web pages, made up for training, whose main text is marked.

Every page is written in a short notation: one line per block, as
``container > container: text``, with ``+`` before the blocks of the main text. A
container is a tag with optional class words, such as ``div.cookie-notice``, and
``*words*`` is a link. A first line ``= container > container`` wraps the whole
page; without it that is ``html > body``.
"""

from __future__ import annotations

import re

PAGES = """
nav.main-menu > ul: *Home* *News* *Sport* *Contact*
header.site-header: *The Daily Example* your morning paper
div.breadcrumb: *Home* *News*
+article > h1: Harbour bridge opens after two years
+article > p: The new bridge over the harbour was opened on Monday by the mayor and a school choir.
+article > p: It carries two lanes of traffic and a wide path for walkers. See *the plans* for more.
+article > blockquote: We waited a long time for this day, said one neighbour.
article > aside.related: *Read also* *Five bridges you should know*
article > div.ad: Buy two tyres and get the third one free this week only
article > div.share-buttons: *Share* *Post* *Mail*
section.comments > div.comment: I drove across it this morning and it is great
section.comments > div.reply: Same here but the path is still closed
form.newsletter-signup: Enter your address to get our letter every week
footer.site-footer: Copyright The Daily Example all rights reserved *Privacy* *Terms*

div.cookie-consent-banner: We use cookies to make this site work please accept them all
div.top-bar > ul.navigation: *Recipes* *Shop* *About us*
aside.sidebar.widget: *Most read* *Ten soups for winter*
+main.content > h1: Lentil soup
+main.content > p: Wash the lentils and let them soak while you chop the onions.
+main.content > ul > li: two cups of lentils
+main.content > ul > li: one onion
+main.content > p: Serve hot.
main.content > div.advertisement.sponsored: The best pans in town now at half the price
main.content > div.popup-modal.subscribe: Subscribe now and never miss a recipe
div.user-comments > p.discussion: Mine turned out too salty what did I do wrong
footer > div.copyright: All recipes tested at home

div.alert.notice: This shop closes early on Friday
div.login > form: Name and password *Forgot it*
div.menu: *Start* *Archive* *Links*
+div.post.entry > h2: Why I walk to work
+div.post.entry > p: The bus is late most days, so one morning I set out on foot.
+div.post.entry > div.text.body: Since then I have seen the river freeze and thaw again.
+div.post.entry > table > tr > td: three kilometres
div.post.entry > div.promo.banner: New shoes for walkers this way
div.post.entry > div.social.tags: *walking* *city*
div.pagination.pager: *Older posts* *Newer posts*
div.disclaimer.legal: Views are my own
div.ads.sponsor: Cheap flights to sunny places book today
div.footer: Made with care *Feed*

div.menu.top: *Home* *Museum* *Tickets*
+div.site.page > section.main.top > div > h1: The clock in the old tower
+div.site.page > section.main > div > p: The clock was built by two sisters and has run ever since.
+div.site.page > section.main > div.user > p: Its bell can be heard in the next village on a quiet night.
+div.site.page > section > div.bar > p: Once a year the town climbs the stairs to oil the wheels.
+div.site.page > section > div > div > pre: twelve strokes at noon
+div.site.page > section > div > div > dl > dd: forty steps to the bell
div.site.page > section > div.comments: My grandfather wound it every Sunday
div.site.page > div.ad: Watches and clocks repaired while you wait
div.footer: Town museum open daily

= html.main-menu-pinned > body.has-sidebar.comments-open
nav.menu: *Home* *Garden* *Tools*
+div.content > h1: Pruning an old apple tree
+div.content > p: Cut on a dry day in late winter, before the buds begin to swell.
+div.content > p: Take out dead wood first and stop when a hat thrown through the crown would not catch.
aside.sidebar: *Most read* *When to plant garlic*
section.comments > div.comment: My tree bore nothing for a year after that
footer.site-footer: Grown and written in the valley

= html > body > form > div.header-fixed
div.menu: *Timetable* *Fares*
+main > h1: Ferry timetable changes in May
+main > p: From the first of May the evening ferry leaves half an hour later on weekdays.
+main > ul > li: the morning ferry is unchanged
main > div.banner: Ten trips for the price of eight
footer: Harbour office
"""

_LINE = re.compile(r"(\+?)([^:]+): (.*)")


def _tags(path: str) -> tuple[str, str]:
    """Start tags and end tags of ``container > container``."""
    tags = [part.strip().split(".") for part in path.split(">")]
    start = "".join(f'<{t[0]} class="{" ".join(t[1:])}">' if t[1:] else f"<{t[0]}>" for t in tags)
    return start, "".join(f"</{t[0]}>" for t in reversed(tags))


def labelled_pages() -> list[tuple[str, list[str]]]:
    """Each page's HTML and the blocks of its main text."""
    out = []
    for page in PAGES.strip().split("\n\n"):
        html, main, around = [], [], _tags("html > body")
        for line in page.splitlines():
            if line.startswith("= "):
                around = _tags(line[2:])
                continue
            mark, path, text = _LINE.fullmatch(line).groups()
            start, end = _tags(path)
            html.append(start + re.sub(r"\*(.+?)\*", r'<a href="#">\1</a>', text) + end)
            if mark:
                main.append(text.replace("*", ""))
        out.append((around[0] + "".join(html) + around[1], main))
    return out
