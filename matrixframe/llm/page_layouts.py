"""Synthetic labelled pages for training the default extractor: common page layouts filled with placeholder words.

Because the words are meaningless, a model can only learn from markup and text structure, which generalize to pages
in any language.
"""

import random
from collections.abc import Iterator

# Maps each boilerplate section type to its semantic HTML tag and its common class, id and role attribute values.
_BOILERPLATE_SECTIONS = {
    "menu": (
        "nav",
        "nav navbar navigation menu breadcrumb breadcrumbs pagination pager toolbar tabs topnav links",
    ),
    "header": ("header", "header masthead banner topbar top brand logo head"),
    "footer": (
        "footer",
        "footer foot bottom legal copyright colophon contentinfo imprint",
    ),
    "sidebar": (
        "aside",
        "sidebar side aside widget related recommended popular trending complementary rail teaser",
    ),
    "sharing": ("div", "share sharing social tags follow"),
    "notice": (
        "dialog",
        "cookie cookies consent notice alert popup modal overlay gdpr disclaimer paywall dialog",
    ),
    "advert": (
        "div",
        "ad ads advert advertisement advertising adsbygoogle adbox sponsor sponsored promo promotion",
    ),
    "form": ("form", "form newsletter subscribe signup login search"),
    "comments": (
        "section",
        "comments comment replies reply discussion responses respond thread feedback",
    ),
}
_CONTENT_NAMES = "content main post entry article story text body prose post-content entry-content article-body".split()
_NEUTRAL_NAMES = "wrapper container page row col inner box block layout grid area list item site section".split()

# Sampling weights for article content, keyed by (outer tag, inner tag, block count, max words per block).
_CONTENT_BLOCK_WEIGHTS = {
    ("", "p", 1, 120): 16,
    ("", "p", 1, 8): 5,
    ("", "h2", 1, 8): 1,
    ("", "h3", 1, 8): 1,
    ("", "pre", 1, 30): 1,
    ("", "div", 1, 80): 1,
    ("ul", "li", 3, 14): 1,
    ("ol", "li", 3, 14): 1,
    ("blockquote", "p", 1, 40): 1,
    ("table", "td", 4, 5): 1,
    ("section", "p", 2, 80): 1,
    ("figure", "figcaption", 1, 12): 1,
    ("dl", "dd", 2, 20): 1,
}


def generate_labelled_pages(count: int, seed: int = 0) -> Iterator[tuple[str, str]]:
    """Generate ``count`` pages as ``(html, main_text)`` pairs, where the main text has one line per block."""
    generator = _PageGenerator(seed)
    return (generator.page() for _ in range(count))


class _PageGenerator(random.Random):
    def page(self) -> tuple[str, str]:
        semantic = self.random() < 0.6
        title = self.words(1, 12)
        article, lines = self.article(title, semantic)
        top_html = self.parts(
            semantic, "header", "menu", "notice", "advert", "form", "sidebar"
        )
        side_html = self.parts(semantic, "comments", "sidebar", "sharing", "advert")
        bottom_html = self.parts(
            semantic, "sidebar", "form", "comments", "notice", "menu"
        ) + self.parts(semantic, "footer")
        main_tag = self.choice(["main" if semantic else "div", "div", "td", ""])
        main_html = self.element(
            main_tag,
            self.choice([*_NEUTRAL_NAMES, "main", "content"]),
            article + side_html,
        )
        wrapper = self.choice(["div", "table", ""]), self.choice([*_NEUTRAL_NAMES, ""])
        body = self.element(*wrapper, top_html + main_html + bottom_html)
        head = f"<head><title>{self.choice([title, f'{title} | {self.words(1, 2)}', self.words(2, 5)])}</title></head>"
        return (
            f"<html>{head}<body>{article if self.random() < 0.08 else body}</body></html>",
            "\n".join(lines),
        )

    def article(self, title: str, semantic: bool) -> tuple[str, list[str]]:
        lines = [title] if self.random() < 0.85 else []
        body = [
            self.element(
                self.choice(["header" * semantic, "", ""]), "", f"<h1>{line}</h1>"
            )
            for line in lines
        ]
        for _ in range(self.choice([1, 1, 2, 3, 5, 8, 12])):
            outer_tag, inner_tag, count, max_words = self.choices(
                list(_CONTENT_BLOCK_WEIGHTS), _CONTENT_BLOCK_WEIGHTS.values()
            )[0]
            texts = [self.words(1, max_words) for _ in range(count)]
            body.append(
                self.element(
                    outer_tag,
                    "",
                    "".join(
                        self.element(inner_tag, "", self.marked(text)) for text in texts
                    ),
                )
            )
            lines += texts
            if self.random() < 0.2:
                body.append(
                    self.part(
                        self.choice(
                            [kind for kind in _BOILERPLATE_SECTIONS if kind != "header"]
                        ),
                        semantic,
                    )
                )
        tag = self.choice(
            ["article", "article", "article", "main"]
            if semantic
            else ["div", "div", "section", ""]
        )
        name = (
            self.choice(_CONTENT_NAMES)
            if self.random() < (0.4 if semantic else 0.7)
            else ""
        )
        return self.element(tag, name, "".join(body)), lines

    def parts(self, semantic: bool, *kinds: str) -> str:
        return "".join(
            self.part(kind, semantic)
            for kind in self.sample(kinds, len(kinds))
            if self.random() < 0.5
        )

    def part(self, kind: str, semantic: bool) -> str:
        tag, names = _BOILERPLATE_SECTIONS[kind]
        links = [
            f'<a href="/">{self.words(1, 8 if kind == "sidebar" else 2)}</a>'
            for _ in range(self.randint(1, 6))
        ]
        links_html = self.choice(
            [
                " | ".join(links),
                "<br>".join(links),
                f"<ul><li>{'<li>'.join(links)}</ul>",
            ]
        )
        if (
            kind in ("menu", "sharing")
            or kind in ("header", "footer", "sidebar")
            and self.random() < 0.3
        ):
            if self.random() < 0.3:
                return self.element(self.choice(["div", "div", "td"]), "", links_html)
            inner_html = links_html
        else:
            tags = self.choices(
                ["p", "p", "p", "div", "", "h2", "h3", "li"],
                k=self.choice([1, 1, 2, 4]),
            )
            texts = [
                self.words(2, 90 if kind in ("comments", "sidebar") else 40)
                for _ in tags
            ]
            texts[0] = "© " * (kind == "footer" and self.random() < 0.6) + texts[0]
            inner_html = "".join(
                self.element(tag, "", text) for tag, text in zip(tags, texts)
            )
        if kind == "header":
            inner_html = (
                self.element(self.choice(["h1", "div"]), "", self.words(1, 3))
                + inner_html
            )
        elif kind in ("form", "notice"):
            inner_html += self.element(
                self.choice(["button", "label", "select"]), "", self.words(1, 2)
            )
        elif kind == "comments":
            inner_html = self.element(
                self.choice(["article" if semantic else "div", "div", "ol", ""]),
                "",
                inner_html,
            )
        if self.random() < 0.03:
            return f"<div hidden>{inner_html}</div>"
        if semantic and tag not in ("div", "section") and self.random() < 0.6:
            return self.element(tag, "", inner_html)
        name = self.choice(names.split()) + self.choice(
            ["", "", f"-{self.choice(_NEUTRAL_NAMES + _CONTENT_NAMES)}"]
        )
        return self.element(
            self.choice(["div", "div", "div", "section"]), name, inner_html
        )

    def element(self, tag: str, name: str, inner_html: str) -> str:
        attribute = f' {self.choice(["class", "id"])}="{name}"' if name else ""
        return f"<{tag}{attribute}>{inner_html}</{tag}>" if tag else inner_html

    def marked(self, text: str) -> str:
        *head, last = text.split(" ")
        return (
            " ".join([*head, f'<a href="/">{last}</a>'])
            if len(head) > 2 and self.random() < 0.3
            else text
        )

    def words(self, min_words: int, max_words: int) -> str:
        words = self.choices(
            ["ba", "lo", "miku", "tesa", "ronda", "velimo", "pantiru"],
            k=self.randint(min_words, max_words),
        )
        return " ".join(words) + f"{self.randrange(10**4)}{self.choice(['.', '.', ''])}"
