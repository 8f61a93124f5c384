"""Made-up web pages whose main text is known, to train the block labeller on."""

from __future__ import annotations

import random

#: Stands in front of main text in a made-up page.
MARK = "\ue000"

_LETTERS = "aaabcdeeeefghiiijklmnnnoooprrssttuvwxyzßéñäç"
#: Names that sites give to the parts of a page.
_NAMES = {
    "content": "content article post entry story main body text post-body article-body entry-content page-content maincontent blog",
    "menu": "nav menu navbar navigation topnav main-menu links tabs breadcrumb breadcrumbs pagination pager",
    "header": "header masthead top topbar banner branding logo site-header",
    "footer": "footer foot bottom copyright colophon site-footer legal credits",
    "side": "sidebar side aside widget rail related recommended popular trending more right-column secondary",
    "advert": "ad ads advert advertisement sponsor sponsored promo banner-ad adsense",
    "notice": "cookie cookies consent notice gdpr alert popup modal newsletter subscribe overlay paywall",
    "comments": "comments comment discussion replies responses disqus comment-list reader-comments",
    "share": "share social sharing follow tags toolbar buttons actions",
    "form": "form search search-form login signup contact subscribe-form",
    "neutral": "wrap wrapper container row inner box section col layout page grid block module",
}
_TAGS = {"menu": "nav nav div ul", "header": "header header div", "footer": "footer footer div", "side": "aside aside div section",
         "advert": "div div aside ins", "notice": "div div section", "comments": "section div div", "share": "div ul", "form": "form"}
_PHRASES = {
    "notice": ["We use cookies to improve this site.", "Accept all", "Subscribe to our newsletter", "Please sign in to continue"],
    "footer": ["&copy; 2024 All rights reserved", "Privacy policy", "Terms of use", "Contact us", "&middot; Imprint"],
    "share": ["Share", "Tweet", "Print", "Like", "Follow us"],
    "comments": ["Reply", "3 comments", "Leave a comment", "says:"],
    "advert": ["Advertisement", "Sponsored", "Buy now"],
    "side": ["Related articles", "Most read", "Read more", "You may also like"],
    "menu": ["Home", "About", "Contact", "News", "Next", "Previous"],
    "form": ["Search", "E-mail", "Send", "Name", "Password"],
    "header": ["Home", "Sign in", "Menu", "Search"],
}


class _Page:
    def __init__(self, seed: int):
        self.rng = random.Random(seed)
        self.named = self.rng.random() < 0.6  # many sites name next to nothing

    def words(self, low: int, high: int) -> str:
        rng, out = self.rng, []
        for _ in range(rng.randint(low, high)):
            word = "".join(rng.choices(_LETTERS, k=rng.choice((2, 2, 3, 3, 4, 5, 7, 9, 12))))
            out.append(word + rng.choice(("",) * 8 + (",", ".")))
        return (" ".join(out) + rng.choice((".", ".", ".", "", "?"))).capitalize()

    def tag(self, name: str, kind: str, inner: str) -> str:
        attribute = ""
        if self.named and self.rng.random() < 0.85:
            names = [self.rng.choice(_NAMES[kind].split())] + [self.rng.choice(_NAMES["neutral"].split())] * (self.rng.random() < 0.3)
            attribute = f' {self.rng.choice(("class", "class", "id"))}="{" ".join(names)}"'
        return f"<{name}{attribute}>{inner}</{name}>"

    def boilerplate(self, kind: str) -> str:
        rng, pieces = self.rng, []
        listed = rng.random() < (0.6 if kind in ("menu", "header", "share") else 0.15)
        long = kind in ("comments", "side", "notice", "advert", "footer")
        for _ in range(rng.randint(1, 7)):
            text = rng.choice(_PHRASES[kind]) if rng.random() < 0.4 else self.words(1, 45 if long and rng.random() < 0.5 else 6)
            link = kind in ("menu", "header", "share", "side") and rng.random() < 0.8 or rng.random() < 0.2
            text = f'<a href="/x">{text}</a>' if link else text
            pieces.append("<li>%s</li>" % text if listed else rng.choice(("<li>{}</li>", "<p>{}</p>", "<div>{}</div>", "{} ", "<span>{}</span>", "<h3>{}</h3>")).format(text))
        pieces = ["<ul>", *pieces, "</ul>"] if listed else pieces
        name = rng.choice(_TAGS[kind].split())
        # an unnamed plain element says nothing about itself, so its name must
        if name in ("div", "section", "ul", "aside") and kind != "side":
            return f'<{name} class="{rng.choice(_NAMES[kind].split())}">{"".join(pieces)}</{name}>'
        return self.tag(name, kind, "".join(pieces))

    def main(self) -> str:
        rng = self.rng
        parts = [f"<h1>{MARK}{self.words(2, 14)}</h1>"] * (rng.random() < 0.9)
        if parts and rng.random() < 0.15:
            parts = [f"<header>{parts[0]}</header>"]
        for _ in range(rng.choice((1, 2, 4, 8, 14))):
            text = self.words(*rng.choice(((1, 5), (5, 30), (30, 90))))
            if rng.random() < 0.2:
                text += f' <a href="/y">{self.words(1, 4)}</a> {self.words(1, 9)}'
            parts.append(rng.choice(
                ("<p>{}</p>",) * 9 + ("<p>{}", "<p><b>{}<br>", "<div>{}</div>", "<h2>{}</h2>", "<ul><li>{}</li></ul>", "<blockquote>{}</blockquote>",
                                      "<blockquote><p>{}</p></blockquote>", "<pre>{}</pre>", "<table><tr><td>{}</td></tr></table>", "<figure><figcaption>{}</figcaption></figure>")
            ).format(MARK + text))
            if rng.random() < 0.06:
                parts.append(self.boilerplate(rng.choice(("advert", "share", "form", "side", "notice"))))
        name = rng.choice(("article", "article", "main", "div", "div", "section", "td"))
        inner = self.tag(name, "content", "".join(parts))
        return self.tag("main", "content", inner) if rng.random() < 0.25 else inner

    def html(self) -> str:
        rng = self.rng
        some = lambda kinds: "".join(self.boilerplate(k) for k in kinds if rng.random() < 0.45)
        middle = some(("side", "advert")) + self.main() + some(("share", "comments", "side", "form", "advert"))
        if rng.random() < 0.5:
            middle = self.tag("div", "neutral", middle)
        return some(("notice", "header", "menu", "form", "advert")) + middle + some(("comments", "side", "notice", "footer", "footer"))


def sample_pages(count: int, seed: int = 11) -> list[str]:
    return [_Page(seed * 1_000_003 + i).html() for i in range(count)]
