"""Labelled synthetic training pages, randomly assembled from common site sections.

Crawled pages can only be labelled automatically when they have semantic markup, and may cover few
templates. Synthetic pages add examples of articles among unmarked comments, notices and sidebars.
The model uses no lexical features from the text, so words are numbered placeholders.
"""

from itertools import count
from random import Random

# Maps each section type to its semantic tag and common class names.
_SECTION_MARKUP = {
    "article": ("article", ["content", "post", "entry-content", "story"]),
    "header": ("header", ["header", "masthead"]),
    "menu": ("nav", ["menu", "navbar", "breadcrumbs"]),
    "notice": ("dialog", ["cookie-notice", "alert", "banner"]),
    "advert": ("aside", ["ad", "sponsored", "promo"]),
    "sidebar": ("aside", ["sidebar", "related", "widget"]),
    "form": ("form", ["newsletter", "login"]),
    "comments": ("aside", ["comments", "discussion"]),
    "footer": ("footer", ["footer", "copyright"]),
}


class _SyntheticPageBuilder:
    """Builds a page marked up with semantic tags, class names, an article tag only, or no hints."""

    def __init__(self, seed: int) -> None:
        self.random = Random(seed)
        self.marking = self.random.choice(["tags", "classes", "article only", "none"])
        self.main_text: list[str] = []
        self._numbers = count()

    def words(self, min_words: int, max_words: int) -> str:
        num_words = self.random.randint(min_words, max_words)
        return " ".join(f"w{next(self._numbers):04}" for _ in range(num_words))

    def prose(self, min_words: int, max_words: int) -> str:
        return self.words(min_words, max_words) + self.random.choice(
            [".", ".", ".", ""]
        )

    def main(self, tag: str, text: str) -> str:
        self.main_text.append(text)
        return f"<{tag}>{text}</{tag}>"

    def part(self, section_type: str, inner_html: str) -> str:
        tag, classes = _SECTION_MARKUP[section_type]
        if self.marking in ("tags", f"{section_type} only"):
            return f"<{tag}>{inner_html}</{tag}>"
        class_name = self.random.choice(classes) if self.marking == "classes" else ""
        return f'<div class="{class_name}">{inner_html}</div>'

    def links(self, max_words: int) -> str:
        links = [
            f'<a href="/">{self.words(1, max_words)}</a>' for _ in self.several(2, 7)
        ]
        list_html = "<ul>" + "".join(f"<li>{link}</li>" for link in links) + "</ul>"
        return self.random.choice([list_html, " | ".join(links)])

    def several(self, min_count: int, max_count: int) -> range:
        return range(self.random.randint(min_count, max_count))

    def perhaps(self, html: str) -> str:
        return self.random.choice([html, html, ""])

    def article_block(self, paragraph_tag: str) -> str:
        block_type = self.random.choice(
            ["heading", "list", "table", "link", "advert", *["plain"] * 6]
        )
        if block_type == "heading":
            return self.main("h2", self.words(1, 6))
        if block_type == "list":
            return f"<ul>{''.join(self.main('li', self.prose(1, 12)) for _ in range(3))}</ul>"
        if block_type == "table":
            cells = "".join(
                self.main("td", self.words(1, 3)) for _ in self.several(1, 3)
            )
            return f"<div><table><tr>{cells}</tr></table></div>"
        if block_type == "link":
            link_text = self.words(1, 8)
            trailing_text = self.prose(1, 20)
            self.main_text.append(f"{link_text} {trailing_text}")
            return f'<p><a href="/">{link_text}</a> {trailing_text}</p>'
        if block_type == "advert":
            ad_html = (
                self.prose(3, 40)
                if self.marking in ("tags", "classes")
                else self.links(6)
            )
            return self.part("advert", ad_html)
        return self.main(paragraph_tag, self.prose(1, self.random.choice([5, 80, 80])))

    def section(self, paragraph_tag: str) -> str:
        lead_paragraph = self.main(paragraph_tag, self.prose(20, 80))
        return lead_paragraph + "".join(
            self.article_block(paragraph_tag) for _ in self.several(1, 5)
        )

    def page(self) -> str:
        title = self.words(2, 10)
        paragraph_tag = self.random.choice(["p", "p", "div"])
        headline = self.main("h1", title) if self.random.random() < 0.75 else ""
        has_article_hint = headline or self.marking != "none"
        sections = [
            self.section(paragraph_tag)
            for _ in self.several(1, 3 if has_article_hint else 1)
        ]
        flat_html = "".join(sections)
        split_html = "</div><div>".join(sections)
        body = self.random.choice(
            [
                flat_html,
                flat_html,
                f"<div>{flat_html}</div>",
                f"<div>{split_html}</div>",
            ]
        )
        comments = (
            f"<div>{self.words(1, 3)}<p>{self.prose(3, 60)}</p></div>" for _ in range(4)
        )
        before = [
            self.part(
                "header",
                f"<div>{self.words(1, 6)}</div>{self.part('menu', self.links(2))}",
            ),
            self.part("notice", f"<p>{self.prose(8, 40)}</p>"),
            self.part("advert", self.prose(3, 20)),
        ]
        after = [
            self.part("comments", f"<h3>{self.words(1, 2)}</h3>" + "".join(comments)),
            self.part(
                "sidebar", self.links(8) + self.perhaps(f"<p>{self.prose(10, 40)}</p>")
            ),
            self.part("form", f"<p>{self.prose(3, 15)}</p>"),
            self.part(
                "footer", f"<p>{self.prose(4, 25)}</p>" + self.perhaps(self.links(2))
            ),
        ]
        before_html, after_html = (
            "".join(map(self.perhaps, parts)) for parts in (before, after)
        )
        page_html = before_html + self.part("article", headline + body) + after_html
        return (
            f"<title>{self.perhaps(title)}</title><body><div>{page_html}</div></body>"
        )


def practice_page(seed: int) -> tuple[str, str]:
    """Generate a synthetic page's HTML and main text, deterministically for a given seed."""
    builder = _SyntheticPageBuilder(seed)
    html = builder.page()
    return html, "\n".join(builder.main_text)
