"""Per-node features for the extraction model: markup, tree position and text statistics."""

import math
import re
from collections import Counter
from typing import NamedTuple

from cohortwise.llm.webpages.dom import HEADING_TAGS, TEXT, Node, Page

# Tags and class, id or role keywords that indicate article content or boilerplate.
ARTICLE_TAGS = frozenset({"article", "main"})
ARTICLE_WORDS = frozenset({"article", "content", "entry", "main", "post", "story"})
BOILERPLATE_TAGS = frozenset(
    {"aside", "dialog", "footer", "form", "menu", "nav", "search"}
)
BOILERPLATE_WORDS = frozenset(
    "ad ads advert advertisement advertising alert banner breadcrumb breadcrumbs comment comments "
    "complementary consent contentinfo cookie cookies copyright discussion disqus footer gdpr "
    "login masthead menu modal nav navbar navigation newsletter notice pagination popup promo "
    "related replies reply share sharing sidebar signup social sponsor sponsored subscribe "
    "toolbar widget".split()
)

FEATURES = (
    "element",
    "text",
    "in_furniture",
    "in_article",
    "outside_article",
    "above_core",
    "in_core",
    "headline",
    "beside_core",
    "link_share",
    "link_list",
    "length",
    "sentence",
)

_NAME_TOKEN_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
# These tags hold prose fragments. Any other element may be the container of a whole article.
_PROSE_TAGS = HEADING_TAGS | {
    TEXT,
    "p",
    "pre",
    "blockquote",
    "ul",
    "ol",
    "li",
    "dl",
    "dt",
    "dd",
}
# Score multiplier for containers marked as boilerplate.
_BOILERPLATE_WEIGHT = 0.001
# Score multiplier for the container of the lead paragraph and for containers in a marked article.
_ARTICLE_BONUS = 8


class ModelNode(NamedTuple):
    """A node of the pruned tree: its index in ``Page.nodes`` (``place``), parent and depth."""

    place: int
    parent: int
    depth: int


class Layout:
    """Per-node properties of a page that depend on each node's ancestors or descendants.

    The *core* is the container with the most prose of its own, plus any siblings with matching
    markup. Without a distinguishing name or tag, a sibling must contain multiple paragraphs and no
    other text. ``in_furniture`` flags the nodes inside boilerplate.
    """

    def __init__(self, page: Page) -> None:
        self.nodes = nodes = page.nodes
        self.chars = [len(node.text) for node in nodes]
        self.link_chars = [node.link_chars for node in nodes]
        self.blocks = [int(node.tag == TEXT) for node in nodes]
        for idx in range(len(nodes) - 1, 0, -1):
            for totals in self.chars, self.link_chars, self.blocks:
                totals[nodes[idx].parent] += totals[idx]
        self.tree = self._prune()

        name_tokens = [
            {token.lower() for token in _NAME_TOKEN_PATTERN.findall(node.names)}
            for node in nodes
        ]
        self._marks_article = [
            node.tag in ARTICLE_TAGS or not ARTICLE_WORDS.isdisjoint(tokens)
            for node, tokens in zip(nodes, name_tokens, strict=True)
        ]
        self._in_any_article = self.within(self._marks_article)
        self._marks_furniture = [
            node.tag in BOILERPLATE_TAGS
            or not node.shown
            or not BOILERPLATE_WORDS.isdisjoint(tokens)
            or (
                (node.tag == "header" or "header" in tokens)
                and not self._in_any_article[node.parent]
            )
            for node, tokens in zip(nodes, name_tokens, strict=True)
        ]
        self.in_furniture = self.within(self._marks_furniture)
        self.headline = self._find_headline(page.title)
        self.core = self._find_core()
        self.above_core = self._lineage(self.core)
        # A form or a "has-sidebar" wrapper around the core does not make it boilerplate.
        for idx in self.above_core:
            self._marks_furniture[idx] = False
        self.in_furniture = self.within(self._marks_furniture)

    def _prune(self) -> list[ModelNode]:
        """Keep the root, text nodes and elements with multiple children that contain text.

        Empty elements and single-child wrappers are dropped so their count cannot bias the model.
        """
        child_counts = Counter(
            node.parent for idx, node in enumerate(self.nodes) if self.blocks[idx]
        )
        tree = [ModelNode(0, 0, 0)]
        tree_indices = [0] * len(self.nodes)
        for idx, node in enumerate(self.nodes[1:], start=1):
            tree_indices[idx] = parent = tree_indices[node.parent]
            if node.tag == TEXT or child_counts[idx] > 1:
                tree_indices[idx] = len(tree)
                tree.append(ModelNode(idx, parent, tree[parent].depth + 1))
        return tree

    def within(self, mask: list[bool]) -> list[bool]:
        """Return, for each node, whether it or any ancestor is set in ``mask``."""
        propagated = list(mask)
        for idx, node in enumerate(self.nodes):
            propagated[idx] = propagated[idx] or propagated[node.parent]
        return propagated

    def _lineage(self, idx: int) -> set[int]:
        path = {idx}
        while idx:
            idx = self.nodes[idx].parent
            path.add(idx)
        return path

    def _find_headline(self, title: str) -> int:
        """Return the index of the heading text best matching the title, the first ``h1``, or 0."""
        best_idx, best_score = 0, (False, 0, False)
        for idx, node in enumerate(self.nodes):
            tag = self.nodes[node.parent].tag
            if node.tag == TEXT and tag in HEADING_TAGS:
                match_length = len(node.text) if node.text in title else 0
                score = (not self.in_furniture[idx], match_length, tag == "h1")
                if (match_length or tag == "h1") and score > best_score:
                    best_idx, best_score = idx, score
        return best_idx

    def _container(self, idx: int) -> int:
        """Return a text node's nearest ancestor that is marked or is a multi-block container."""
        while idx and not (self._marks_article[idx] or self._marks_furniture[idx]):
            if self.blocks[idx] > 1 and self.nodes[idx].tag not in _PROSE_TAGS:
                break
            idx = self.nodes[idx].parent
        return idx

    def _find_core(self) -> int:
        scores = [0.0] * len(self.nodes)
        lead_container = None
        for idx, node in enumerate(self.nodes):
            if node.tag == TEXT:
                container = self._container(idx)
                non_link_chars = len(node.text) - node.link_chars
                scores[container] += non_link_chars
                if (
                    lead_container is None
                    and 0 < self.headline < idx
                    and self._opens_article(idx)
                ):
                    lead_container = container
        for idx in range(len(scores)):
            scores[idx] *= _BOILERPLATE_WEIGHT if self.in_furniture[idx] else 1
            scores[idx] *= _ARTICLE_BONUS ** (
                self._in_any_article[idx] + (idx == lead_container)
            )
        return scores.index(max(scores))

    def _opens_article(self, idx: int) -> bool:
        node = self.nodes[idx]
        is_prose = 2 * node.link_chars < len(node.text) and not self.in_furniture[idx]
        return is_prose and (_is_sentence(node) or len(node.text) > 100)

    def _in_core(self) -> list[bool]:
        core = self.nodes[self.core]
        has_distinctive_markup = bool(core.names) or core.tag == "section"
        signature = core.parent, core.tag, core.names
        matches_core = [
            (node.parent, node.tag, node.names) == signature for node in self.nodes
        ]
        if not has_distinctive_markup:
            paragraph_containers = (
                self._runs_of_paragraphs() if core.tag == "div" else set()
            )
            matches_core = [
                is_match and idx in paragraph_containers
                for idx, is_match in enumerate(matches_core)
            ]
        matches_core[self.core] = True
        return self.within(matches_core)

    def _runs_of_paragraphs(self) -> set[int]:
        """Return elements whose only text is two or more child paragraphs with low link density."""
        paragraph_counts = Counter(
            self.nodes[node.parent].parent
            for node in self.nodes
            if 2 * node.link_chars < len(node.text)
            and self.nodes[node.parent].tag == "p"
        )
        return {
            idx
            for idx, count in paragraph_counts.items()
            if 1 < count == self.blocks[idx]
        }

    def _under_headline(self, headline_path: set[int]) -> list[bool]:
        """Flag the smallest subtree containing headline and core, if the headline comes first."""
        common_ancestor = max(headline_path & self.above_core, default=0)
        starts_with_headline = common_ancestor > 0 and not any(
            node.text for node in self.nodes[common_ancestor : self.headline]
        )
        return self.within(
            [
                starts_with_headline and idx == common_ancestor
                for idx in range(len(self.nodes))
            ]
        )

    def article(self) -> int | None:
        """Return the innermost ``article`` around the core, else the innermost marked as one."""
        candidates = [idx for idx in self.above_core if self._marks_article[idx]]
        return max(
            candidates,
            key=lambda idx: (self.nodes[idx].tag == "article", idx),
            default=None,
        )

    def features(self) -> list[tuple[float, ...]]:
        """Compute ``FEATURES`` for each node in ``tree``, zeroing text features in boilerplate."""
        article_idx = self.article()
        in_core = self._in_core()
        in_article = self.within([idx == article_idx for idx in range(len(self.nodes))])
        headline_path = self._lineage(self.headline) if self.headline else set()
        under_headline = self._under_headline(headline_path)
        rows = []
        for idx, _, _ in self.tree:
            node = self.nodes[idx]
            type_flags = node.tag != TEXT, node.tag == TEXT
            if self.in_furniture[idx]:
                rows.append((*type_flags, 1, *[0] * (len(FEATURES) - 3)))
                continue
            contains_core = idx in self.above_core
            link_density = (
                0 if contains_core else self.link_chars[idx] / max(1, self.chars[idx])
            )
            row = (
                *type_flags,
                0,
                in_article[idx],
                article_idx is not None
                and not (in_article[idx] or contains_core or in_core[idx]),
                contains_core,
                in_core[idx],
                idx in headline_path,
                under_headline[idx] and not in_core[idx],
                link_density,
                link_density > 0.7 and self.blocks[idx] > 1,
                min(1.0, math.log1p(len(node.text)) / 6),
                _is_sentence(node),
            )
            rows.append(row)
        return rows


def _is_sentence(node: Node) -> bool:
    return node.text.endswith((".", "!", "?", "。"))
