"""Labelled web pages to learn main-text extraction from.

Pages are put together at random from the parts that sites have, in several
styles of markup, filled with invented words. The attribute ``LABEL`` marks
where the main text begins (1) and what inside it doesn't belong to it (0).
"""

from __future__ import annotations

from random import Random

from sparkwright.llm.page_tree import LABEL

_SYLLABLES = "ka lo mi ren tas u vel on der shi bra ti no es quo ma pel ir ud fe".split()
_MAIN = ["content", "post", "entry-content", "article-body", "story", "main-text", "post-body", ""]
_SIDE = {"nav": ["menu", "navigation", "navbar", "breadcrumbs", "pagination", "toc-links"],
         "header": ["header", "site-header", "masthead", "top-bar", "banner", "logo"],
         "footer": ["footer", "site-footer", "copyright", "legal", "colophon", "bottom"],
         "aside": ["sidebar", "related-posts", "widget", "recommended", "popular", "trending"],
         "ad": ["ad", "ads", "advert", "advertisement", "sponsored", "promo", "ad-slot"],
         "notice": ["cookie-notice", "cookie-banner", "consent", "notice", "alert", "popup"],
         "form": ["newsletter", "subscribe", "search-form", "login", "signup", "contact"],
         "comments": ["comments", "comment-list", "responses", "discussion", "disqus", "replies"],
         "share": ["share", "social", "share-buttons", "tags", "author-links", "meta-links"]}


class _Page:
    def __init__(self, seed: int):
        self.r = Random(seed)
        self.bare = self.r.random() < 0.15  # no class names at all

    def words(self, least: int, most: int) -> str:
        n = int(least * (most / least) ** self.r.random())
        made = ["".join(self.r.choices(_SYLLABLES, k=self.r.randint(1, 4))) for _ in range(n)]
        text = " ".join(made).capitalize()
        return text + self.r.choice([".", ".", ".", "", "!", "?"])

    def tag(self, tag: str, inside: str, names: list[str] | None = None, label: str = "") -> str:
        said = ""
        if names and not self.bare:
            said = f' {self.r.choice(["class", "class", "id"])}="{self.r.choice(names)}"'
        mark = f' {LABEL}="{label}"' if label else ""
        return f"<{tag}{said}{mark}>{inside}</{tag}>"

    def links(self) -> str:
        items = [f'<a href="#">{self.words(1, 4).rstrip(".!?")}</a>'
                 for _ in range(self.r.randint(2, 9))]
        if self.r.random() < 0.7:
            return "<ul>" + "".join(f"<li>{i}</li>" for i in items) + "</ul>"
        return " | ".join(items)

    def side(self, kind: str, label: str = "") -> str:
        own = kind in ("nav", "header", "footer", "aside", "form")
        tag = kind if own and (self.bare or self.r.random() < 0.6) else \
            self.r.choice(["div", "div", "section"])
        text = lambda a, b: self.r.choice(["{}", "<p>{}</p>", "<span>{}</span>"]).format(
            self.words(a, b))
        inside = {"nav": self.links, "header": lambda: text(1, 8) + self.links(),
                  "footer": lambda: f"&copy; {text(2, 30)}" + self.links() * self.r.randint(0, 1),
                  "aside": lambda: f"<h3>{self.words(1, 4)}</h3>" + self.r.choice(
                      [self.links(), text(5, 60)]),
                  "ad": lambda: text(2, 40), "notice": lambda: text(5, 50) + "<button>ok</button>",
                  "form": lambda: f"<label>{self.words(1, 4)}</label><input>" + text(2, 20),
                  "comments": lambda: f"<h3>{self.words(1, 3)}</h3>" + "".join(
                      self.tag("div", f"<p>{self.words(2, 80)}</p>", ["comment", "reply"])
                      for _ in range(self.r.randint(1, 5))),
                  "share": self.links}[kind]()
        if self.bare and tag in ("div", "section"):
            tag = {"ad": "aside", "notice": "aside", "comments": "aside"}.get(kind, "nav")
        return self.tag(tag, inside, _SIDE[kind], label)

    def main(self) -> str:
        r, parts = self.r, []
        if r.random() < 0.85:
            parts.append(f"<h1>{self.words(1, 14)}</h1>")
        for _ in range(r.randint(1, 12)):
            kind = r.random()
            if kind < 0.75:
                parts.append(f"<p>{self.words(1, 150)}</p>")
            elif kind < 0.83:
                parts.append(f"<h2>{self.words(1, 8)}</h2>")
            elif kind < 0.89:
                items = "".join(f"<li>{self.words(1, 25)}</li>" for _ in range(r.randint(1, 6)))
                parts.append(f"<ul>{items}</ul>")
            elif kind < 0.93:
                parts.append(f"<blockquote><p>{self.words(3, 60)}</p></blockquote>")
            elif kind < 0.96:
                parts.append(f"<p><a href='#'>{self.words(1, 9)}</a> {self.words(1, 30)}</p>")
            else:
                cells = "".join(f"<td>{self.words(1, 5)}</td>" for _ in range(3))
                parts.append(f"<table><tr>{cells}</tr></table>")
        for kind in ("ad", "share", "form", "aside", "notice"):
            if r.random() < 0.12:
                parts.insert(r.randint(0, len(parts)), self.side(kind, "0"))
        if r.random() < 0.1:
            parts.append(self.side("comments", "0"))
        return "".join(parts)

    def html(self) -> str:
        r = self.r
        tag = r.choice(["article", "article", "main"] + ["div", "section"] * (not self.bare))
        names = [n for n in _MAIN if n or tag in ("article", "main")]
        body = self.tag(tag, self.main(), names, "1")
        after = [self.side(k) for k in ("comments", "aside", "share", "ad") if r.random() < 0.35]
        middle = "".join([*after[:1], body, *after[1:]] if r.random() < 0.3 else [body, *after])
        if r.random() < 0.5:
            middle = self.tag("div", middle, ["wrapper", "container", "page", "layout", "row"])
        before = [self.side(k) for k in ("notice", "header", "nav", "ad", "form")
                  if r.random() < 0.5]
        last = [self.side(k) for k in ("form", "nav", "footer", "notice") if r.random() < 0.5]
        return f"<html><body>{''.join(before)}{middle}{''.join(last)}</body></html>"


def labelled_pages(count: int, seed: int = 0) -> list[str]:
    """``count`` pages, the same for the same ``seed``."""
    return [_Page(seed * 1_000_003 + i).html() for i in range(count)]
