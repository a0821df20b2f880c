"""Web pages composed at random from known parts, to train the article extractor on.

Real pages rarely say which of their parts are the article.  These do: every text
carries its label.  Layouts vary in what stands around the article, in tags and
class names or the lack of them, in depth, and in unclosed markup.
"""

from __future__ import annotations

import random

_SYLLABLES = "an ba ce di en fo ga he in ja ko la me no or pa qui re so ta un ver wi xo ya zu ße né ção".split()


class PageWriter:
    """Writes one page; ``labels`` tells for each of its texts, in page order, whether it belongs to the article."""

    def __init__(self, rng: random.Random):
        self.rng, self.labels, self.parts = rng, [], []

    def words(self, n: int) -> str:
        rng = self.rng
        words = ["".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(n)]
        return " ".join(w + rng.choice(("", "", "", "", "", ",", ".")) for w in words)

    def sentences(self, n: int) -> str:
        return self.words(n).capitalize() + "."

    def text(self, text: str, main: bool = False) -> str:
        self.labels.append(main)
        return text

    def box(self, names: str, tags: str = "div", neutral: float = 0.0) -> tuple[str, str]:
        """Start and end tag of an element with one of ``names`` as its class or id, or a name that says nothing."""
        rng = self.rng
        name = rng.choice(names.split()) if rng.random() >= neutral else rng.choice(("row", "col", "wrap", "inner", "c12", "x"))
        tag = rng.choice(tags.split())
        name = rng.choice(("%s", "%s", "site-%s", "%s-1", "%s box")) % name
        return f'<{tag} {rng.choice(("class", "class", "id"))}="{name}">', f"</{tag}>"

    def links(self, n: int) -> str:
        href = lambda: f'<a href="/{self.rng.random()}">{self.text(self.words(self.rng.randint(1, 4)))}</a>'
        if self.rng.random() < 0.7:
            return "<ul>" + "".join(f"<li>{href()}</li>" for _ in range(n)) + "</ul>"
        return "".join(f"<div>{href()}</div>" for _ in range(n))

    def around(self, tag: str, names: str, inside: str, plain: float = 0.4) -> str:
        """``inside`` in the tag made for it, or in a box that its name describes."""
        start, end = (f"<{tag}>", f"</{tag}>") if self.rng.random() < plain else self.box(names, f"div section {tag}")
        return start + inside + end

    def extra(self) -> str:
        """A part that is not the article and can stand anywhere."""
        rng = self.rng
        kind = rng.randrange(6)
        short = lambda: self.text(self.sentences(rng.randint(2, 25)))
        if kind < 2:
            start, end = self.box("ad ads advert banner sponsored promo", "div div section")
            return start + short() + end
        if kind == 2:
            return self.around("aside", "sidebar related recommended widget", f"<h3>{self.text(self.words(2))}</h3>" + self.links(rng.randint(2, 6)))
        if kind == 3:
            start, end = self.box("cookie-notice consent alert popup", "div")
            return start + f"<p>{short()}</p>" + "<button>OK</button>" + end
        if kind == 4:
            field = f"<label>{self.text(self.words(2))} <input name=q></label><button>{self.words(1)}</button>"
            return self.around("form", "newsletter search signup login", f"<p>{short()}</p>{field}" if rng.random() < 0.5 else field, 0.7)
        start, end = self.box("share social sharing", "div")
        return start + self.links(3) + end

    def paragraph(self) -> str:
        rng = self.rng
        size = rng.choice((1, 3, 12, 40, 90))
        text = self.text(self.sentences(size), True)
        form = rng.random()
        if form < 0.6:
            return f"<p>{text}</p>"
        if form < 0.7:
            return f"<p><b>{text}<br>"
        if form < 0.75:
            return f"<h2>{text}</h2>"
        if form < 0.8:
            return f"<blockquote><p>{text}</p></blockquote>"
        if form < 0.88:
            return "<ul><li>" + text + "".join("<li>" + self.text(self.words(rng.randint(1, 12)), True) for _ in range(rng.randint(1, 5))) + "</ul>"
        if form < 0.92:
            return f"<table><tr><td>{text}<td>" + self.text(self.words(3), True) + "</table>"
        if form < 0.96:
            return f"<div>{text} <a href=/x>{self.words(2)}</a></div>"
        return f"<figure><img src=x><figcaption>{text}</figcaption></figure>"

    def article(self) -> str:
        rng = self.rng
        title = f"<h1>{self.text(self.words(rng.randint(1, 12)), True)}</h1>" if rng.random() < 0.85 else ""
        inside = [f"<header>{title}</header>" if title and rng.random() < 0.15 else title]
        for _ in range(rng.choice((1, 2, 4, 7, 15))):
            if rng.random() < 0.06:
                inside.append(self.extra())
            inside.append(self.paragraph())
        body = "".join(inside)
        if rng.random() < 0.2:
            start, end = self.box("text body content", "div section", 0.5)
            body = start + body + end
        start, end = rng.choice((("<article>", "</article>"), ("<article>", "</article>"), ("<main>", "</main>"), ("", ""),
                                 self.box("content article post entry story main", "div article", 0.4)))
        return start + body + (self.comments() if rng.random() < 0.1 else "") + end

    def comments(self) -> str:
        rng = self.rng
        each = lambda: rng.choice(("<li>%s</li>", '<div class="comment">%s</div>', "<article>%s</article>", "%s")) % (
            f"<p>{self.text(self.words(2))}</p><p>{self.text(self.sentences(rng.choice((4, 20, 60))))}</p>")
        start, end = self.box("comments replies discussion respond", "div section ol")
        return start + (f"<h3>{self.text(self.words(2))}</h3>" if rng.random() < 0.5 else "") + "".join(each() for _ in range(rng.randint(1, 6))) + end

    def page(self) -> str:
        rng, chance = self.rng, lambda p: self.rng.random() < p
        out = ["<!DOCTYPE html><html><head><title>t</title></head><body>"]
        wrap = self.box("page wrapper", "div", 0.5) if chance(0.3) else ("", "")
        out.append(wrap[0])
        if chance(0.4):
            inside = f"<h2>{self.text(self.words(2))}</h2>" + (f"<p>{self.text(self.words(6))}</p>" if chance(0.5) else "")
            out.append(self.around("header", "header masthead topbar", inside))
        if chance(0.8):
            out.append(self.around("nav", "nav menu navigation breadcrumbs", self.links(rng.randint(2, 9)), 0.7))
        for _ in range(rng.choice((0, 1, 1, 2))):
            out.append(self.extra())
        if chance(0.97):
            out.append(self.article())
        if chance(0.25):
            out.append(self.comments())
        for _ in range(rng.choice((0, 0, 1, 2))):
            out.append(self.extra())
        if chance(0.85):
            text = self.text("&copy; " + self.sentences(rng.randint(2, 15)))
            out.append(self.around("footer", "footer copyright", f"<p>{text}</p>" if chance(0.3) else text, 0.7))
        out.append(wrap[1] + ("</body></html>" if chance(0.8) else ""))
        return "".join(out)


def labelled_pages(n: int, seed: int) -> tuple[list[str], list[list[bool]]]:
    """``n`` pages and, for each, whether each of its texts belongs to the article."""
    writers = [PageWriter(random.Random(f"{seed}:{i}")) for i in range(n)]
    return [w.page() for w in writers], [w.labels for w in writers]
