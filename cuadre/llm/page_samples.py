"""Labelled pages for training main-text extraction, built from common layouts.

Invented pages put an article among menus, banners, side columns, notices, adverts,
forms, comments and footers, with or without telling element names and classes. All
text is random letters: only structure can tell the parts apart. Text of the article
starts with ``MARK``.
"""

from __future__ import annotations

import random

MARK = "\ue000"
#: Class and id words of the parts of a page, as sites commonly use them.
NAMES = {
    "main": "article content main post entry story body text page",
    "menu": "nav menu navigation breadcrumb breadcrumbs navbar toc pagination",
    "header": "header banner masthead logo top brand",
    "footer": "footer copyright bottom legal colophon",
    "side": "sidebar aside widget related recommended trending popular rail",
    "notice": "notice cookie cookies consent alert gdpr newsletter subscribe popup modal paywall message",
    "advert": "ad ads advert advertisement sponsor sponsored promo promotion",
    "comments": "comment comments reply replies discussion respond disqus",
    "share": "share social sharing follow tags meta byline",
    "form": "form search login signup contact",
}


class PageMaker:
    def __init__(self, seed: int):
        self.random = random.Random(seed)

    def words(self, low: int, high: int) -> str:
        r = self.random
        found = ["".join(r.choices("etaoinshrdlu", k=r.randint(1, 9))) + ("," if r.random() < 0.08 else "")
                 for _ in range(r.randint(low, high))]
        return " ".join(found).capitalize()

    def sentence(self, low: int = 4, high: int = 25) -> str:
        return self.words(low, high) + "."

    def attribute(self, part: str) -> str:
        r = self.random
        if r.random() < 0.25:
            return ""
        name = r.choice(NAMES[part].split()) + r.choice(["", "", "-box", "_1", "-wrap"])
        return f' {r.choice(["class", "class", "id"])}="{name}"'

    def links(self, n: int) -> str:
        r = self.random
        item = [f'<a href="/x">{self.words(1, 4)}</a>' for _ in range(n)]
        return r.choice(["<ul>" + "".join(f"<li>{i}</li>" for i in item) + "</ul>", " | ".join(item),
                         "".join(f"<div>{i}</div>" for i in item)])

    def boilerplate(self, part: str) -> str:
        r = self.random
        tag = r.choice({"menu": ["nav", "div", "ul"], "header": ["header", "div"], "footer": ["footer", "div"],
                        "side": ["aside", "div", "section"], "comments": ["section", "div"],
                        "form": ["form"]}.get(part, ["div", "div", "section", "p"]))
        if part == "comments":
            one = r.choice(["div", "li", "article"])
            inner = f"<h3>{self.words(1, 3)}</h3>" + "".join(
                f'<{one} class="comment"><b>{self.words(1, 2)}</b><p>{self.sentence()} {self.sentence()}</p></{one}>'
                for _ in range(r.randint(1, 6)))
        elif part == "form":
            inner = f"<label>{self.words(1, 4)}</label><input name=q><p>{self.sentence(3, 9)}</p><button>Go</button>"
        elif part in ("menu", "side", "share"):
            inner = (f"<h3>{self.words(1, 4)}</h3>" if part == "side" else "") + self.links(r.randint(2, 9))
            inner += f"<p>{self.sentence()}</p>" if part == "side" and r.random() < 0.5 else ""
        elif part == "header":
            inner = f"<a href='/'>{self.words(1, 3)}</a>" + (self.links(4) if r.random() < 0.5 else self.sentence(2, 8))
        elif part == "footer":
            inner = f"&copy; {self.words(1, 3)} &middot; {self.sentence(3, 18)}" + (self.links(3) if r.random() < 0.5 else "")
        else:
            inner = " ".join(self.sentence() for _ in range(r.randint(1, 3)))
            inner = f"<p>{inner}</p>" if tag != "p" and r.random() < 0.4 else inner
        return f"<{tag}{self.attribute(part)}>{inner}</{tag}>"

    def paragraph(self) -> str:
        r, text = self.random, MARK + " ".join(self.sentence(1, 25) for _ in range(self.random.choice([1, 1, 2, 4, 8])))
        kind = r.random()
        if kind < 0.05:
            return f"<ul><li>{text}</li><li>{MARK}{self.words(2, 12)}</li></ul>"
        if kind < 0.1:
            return f"<blockquote><p>{text}</p></blockquote>"
        if kind < 0.15:
            return f"<h2>{MARK}{self.words(2, 8)}</h2><p>{text}</p>"
        if kind < 0.2:
            return f"<table><tr><td>{MARK}{self.words(1, 4)}</td><td>{MARK}{self.words(1, 4)}</td></tr></table>"
        if kind < 0.25:
            return f'<p>{text} <a href="/y">{self.words(1, 5)}</a> {self.words(1, 9)}.</p>'
        return f"<p><b>{text}<br>" if kind < 0.3 else f"<p>{text}</p>"

    def article(self) -> str:
        r = self.random
        title = f"<h1>{MARK}{self.words(2, 12)}</h1>"
        title = f"<header>{title}</header>" if r.random() < 0.15 else title
        parts = [self.paragraph() for _ in range(r.choice([1, 2, 4, 8, 15]))]
        for part in ("advert", "share", "side", "notice", "comments", "form"):
            if r.random() < 0.12:
                parts.insert(len(parts) if part == "comments" else r.randint(0, len(parts)), self.boilerplate(part))
        tag = r.choice(["article", "article", "main", "div", "section"])
        body = f"<{tag}{self.attribute('main')}>{title if r.random() < 0.9 else ''}{''.join(parts)}</{tag}>"
        return f"<div{self.attribute('main')}>{body}</div>" if r.random() < 0.3 else body

    def page(self) -> str:
        r = self.random
        before = [self.boilerplate(p) for p in ("header", "menu", "notice", "advert", "form", "side") if r.random() < 0.5]
        after = [self.boilerplate(p) for p in ("share", "comments", "side", "advert", "notice", "form", "footer")
                 if r.random() < 0.5]
        inner = "".join([*before, self.article(), *after])
        inner = f"<div id=page>{inner}</div>" if r.random() < 0.3 else inner
        return f"<html><head><title>x</title></head><body>{inner}</body></html>"
