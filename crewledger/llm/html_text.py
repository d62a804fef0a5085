"""Main text extraction from HTML using composite text density (Sun, Song and Liao, 2011).

Articles have many characters per tag and few links; menus and teasers are the opposite. Each node
gets a density score that reflects both, and the container with the highest sum of child densities
is selected as the article. Pages are processed independently, so no shuffle is required.
"""

import math
import re
from collections import defaultdict
from dataclasses import dataclass, field
from html.parser import HTMLParser
from itertools import pairwise

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, col, length

# HTML tags, grouped by their role in text extraction.
VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
HEADING_TAGS = set("h1 h2 h3 h4 h5 h6".split())
CONTAINER_TAGS = set("article body center div form main section td".split())
BOILERPLATE_TAGS = set("aside dialog footer form header menu nav".split())
NON_TEXT_TAGS = set(
    "audio button canvas iframe noscript object script select style svg template textarea title "
    "video".split()
)
BLOCK_TAGS = set(
    "address blockquote br caption dd details dl dt fieldset figcaption figure hgroup hr legend li "
    "ol p pre summary table tbody tfoot th thead tr ul".split()
).union(HEADING_TAGS, CONTAINER_TAGS, BOILERPLATE_TAGS)
PROSE_TAGS = set("blockquote br dl figure ol p pre table ul".split()) | HEADING_TAGS

# Maps a start tag to the open tags it implicitly closes and the ancestors that bound the search.
IMPLIED_END_TAGS = {
    "a": (["a"], []),
    "li": (["li"], ["menu", "ol", "ul"]),
    "dd": (["dd", "dt"], ["dl"]),
    "dt": (["dd", "dt"], ["dl"]),
    "td": (["td", "th"], ["table"]),
    "th": (["td", "th"], ["table"]),
    "tr": (["tr"], ["table"]),
}

# ARIA role equivalents of ``BOILERPLATE_TAGS``.
BOILERPLATE_ROLES = set(
    "alert banner complementary contentinfo dialog navigation search".split()
)

# Class and id keywords that flag an element as possible boilerplate. Articles can use them too,
# as in "related-work", so a match only raises the density required to keep the element.
COMMENT_WORDS = set("comment commentlist comments disqus replies reply".split())
BOILERPLATE_WORDS = COMMENT_WORDS | set(
    "ad ads advert advertisement advertising adverts alert banner breadcrumb breadcrumbs "
    "consent cookie cookies copyright dialog discussion footer gdpr header masthead "
    "menu modal nav navbar navigation newsletter notice pagination popup promo related share "
    "sharing side sidebar signup social sponsor sponsored subscribe toolbar topbar widget".split()
)

# Class keywords that identify an article header, as in "entry-header".
ARTICLE_WORDS = {"article", "entry", "post", "story"}

# Prefixes of classes that describe a state or topic, such as "has-sidebar" or "tag-ads".
MODIFIERS = {"category", "has", "is", "no", "tag", "with", "without"}


@dataclass(slots=True, eq=False)
class Node:
    """A DOM element, or a text node if ``tag`` is empty. Its subtree is ``nodes[start:end]``."""

    tag: str
    parent: "Node | None"
    start: int
    end: int = 0
    text: str = ""
    words: frozenset = frozenset()
    children: list = field(default_factory=list)
    article: "Node | None" = None
    in_link: bool = False
    opens_with_link: bool = False
    suspect: bool = False
    dropped: bool = False
    chars: int = 0
    link_chars: int = 0
    tags: int = 0
    link_tags: int = 0
    landmarks: int = 0
    density: float = 0.0
    density_sum: float = 0.0


class PageTree(HTMLParser):
    """Parses HTML into nodes in document order, closing unclosed elements as a browser would."""

    def __init__(self, html: str):
        super().__init__()
        self.nodes = [Node("body", None, 0)]
        self.stack = self.nodes[:]
        self.depths = defaultdict(list)
        # Truncate numeric character references to stay under Python's integer parsing limit.
        # Eight digits already exceed the Unicode range.
        self.feed(re.sub(r"&#0*([0-9]{1,8})[0-9]*", r"&#\1", html))
        self.close()

    def add(self, tag: str, **kwargs) -> Node:
        parent = self.stack[-1]
        node = Node(tag, parent, len(self.nodes), in_link=parent.in_link, **kwargs)
        node.article = parent.article or (node if tag == "article" else None)
        parent.children.append(node)
        self.nodes.append(node)
        return node

    def innermost(self, tags) -> int:
        return max(
            (self.depths[tag][-1] for tag in tags if self.depths[tag]), default=0
        )

    def end(self, tags, scope_tags=()) -> None:
        depth = self.innermost(tags)
        if depth and depth > self.innermost(scope_tags):
            while len(self.stack) > depth:
                self.depths[self.stack.pop().tag].pop()

    def handle_starttag(self, tag: str, attrs: list) -> None:
        if tag in ("html", "head", "body"):
            return
        if tag in BLOCK_TAGS and tag != "br":
            self.end(
                ["p", *HEADING_TAGS] if tag == "p" or tag in HEADING_TAGS else ["p"],
                NON_TEXT_TAGS,
            )
        if tag in IMPLIED_END_TAGS:
            self.end(*IMPLIED_END_TAGS[tag])

        node = self.add(tag, dropped=tag in NON_TEXT_TAGS)
        if attrs:
            attr_map = {name: value or "" for name, value in attrs}
            labels = " ".join(
                attr_map.get(name, "") for name in ("class", "id")
            ).split()
            for label in labels:
                words = [
                    word.lower()
                    for word in re.findall(r"[A-Z]?[a-z]+|[A-Z]+|\d+", label)
                ]
                if MODIFIERS.isdisjoint(words[:1]):
                    node.words = node.words.union(words)
            hidden_style = re.search(
                r"display:\s*none|visibility:\s*hidden", attr_map.get("style", "")
            )
            node.dropped |= "hidden" in attr_map or bool(hidden_style)
            node.dropped |= attr_map.get("role") in BOILERPLATE_ROLES
            node.in_link |= tag == "a" and "href" in attr_map
        if tag not in VOID_TAGS:
            self.depths[tag].append(len(self.stack))
            self.stack.append(node)

    def handle_endtag(self, tag: str) -> None:
        if tag in HEADING_TAGS:
            self.end(HEADING_TAGS)
        else:
            self.end(
                [tag],
                (
                    ()
                    if tag in BLOCK_TAGS or tag in NON_TEXT_TAGS or tag == "a"
                    else CONTAINER_TAGS
                ),
            )

    def handle_data(self, text: str) -> None:
        self.add("", text=text)

    def parse_marked_section(self, position: int, report: int = 1) -> int:
        """Skip ``<![...]>`` as browsers do; the base class raises on unknown keywords."""
        return self.parse_bogus_comment(position)


def compute_subtree_stats(nodes: list[Node]) -> None:
    """Count the characters, tags, links and landmarks in each subtree, excluding dropped nodes."""
    for node in reversed(nodes):
        node.end = node.children[-1].end if node.children else node.start + 1
        node.chars = len(node.text.strip())
        node.link_chars = node.chars * node.in_link
        node.tags = node.link_tags = 0
        node.landmarks = int(node.tag in ("article", "h1", "main"))
        for child in node.children:
            if not child.dropped:
                if not node.chars:
                    node.opens_with_link = child.opens_with_link
                node.chars += child.chars
                node.link_chars += child.link_chars
                node.tags += child.tags + bool(child.tag)
                node.link_tags += child.link_tags + (child.tag == "a")
                node.landmarks += child.landmarks
        # Only standalone links count, not links that just start a sentence.
        if not node.tag or node.tag == "p":
            node.opens_with_link = node.link_chars == node.chars


def is_boilerplate(node: Node) -> bool:
    """Return whether an element's tag marks it as boilerplate."""
    if node.tag not in BOILERPLATE_TAGS:
        return False
    parent = node.parent
    article_keywords = ARTICLE_WORDS & (node.words | parent.words)
    in_article = parent.article or parent.tag == "main" or article_keywords
    if node.tag == "header" and in_article and node.landmarks:
        # In an article header, keep the headline and mark the other children as dropped.
        for child in node.children:
            child.dropped |= not child.landmarks
        return False
    # A form may wrap the whole page.
    return not (node.tag == "form" and node.landmarks)


def is_boilerplate_candidate(node: Node) -> bool:
    """Return whether a container's class or id suggests boilerplate.

    If it contains a landmark (``article``, ``h1`` or ``main``), only comment keywords count.
    """
    is_container = node.tag in CONTAINER_TAGS or node.tag in ("figure", "ol", "p", "ul")
    matched_keywords = node.words & (
        COMMENT_WORDS if node.landmarks else BOILERPLATE_WORDS
    )
    return is_container and bool(matched_keywords)


def is_link_block(node: Node) -> bool:
    """Return whether a container is mostly link text, such as a link list or an ad."""
    is_container = node.tag in CONTAINER_TAGS or node.tag in ("ol", "ul")
    return is_container and node.link_chars > 0.75 * node.chars and not node.landmarks


def unwrap_children(node: Node) -> list[Node]:
    """Return the non-empty children below any wrappers, keeping a single prose block intact."""
    children = [node]
    while len(children) == 1 and children[0].tag not in PROSE_TAGS:
        children = [
            child for child in children[0].children if child.chars and not child.dropped
        ]
    return children


def has_prose(node: Node) -> bool:
    """Return whether an element is prose or directly contains prose."""
    children = unwrap_children(node)
    has_paragraphs = any(child.tag in ("p", "section") for child in children)
    return len(children) == 1 or (has_paragraphs and not node.opens_with_link)


def is_dense_prose(node: Node, best_node: Node) -> bool:
    """Return whether a boilerplate candidate looks like article content despite its class or id.

    It must contain prose and either start with a heading or have a total child density at least as
    high as the density of ``best_node``. Comment sections never qualify.
    """
    children = unwrap_children(node)
    if node.words & COMMENT_WORDS or not children or not has_prose(node):
        return False
    return (
        children[0].tag in HEADING_TAGS
        or sum(child.density for child in children) >= best_node.density
    )


def find_thread_entries(node: Node) -> list[Node]:
    """Return the entries of a comment thread or teaser list, or an empty list for other elements.

    Each entry is a container that starts with a link (to its author or story) and has text blocks.
    """
    entries = [
        child
        for child in node.children
        if child.density and child.tag not in HEADING_TAGS
    ]
    is_thread = len(entries) > 1 and all(
        (entry.tag in CONTAINER_TAGS or entry.tag == "li")
        and entry.opens_with_link
        and any(child.tag in BLOCK_TAGS and child.density for child in entry.children)
        for entry in entries
    )
    return entries if is_thread else []


def composite_density(node: Node, body: Node) -> float:
    """Compute characters per tag, weighted to favour a low link ratio relative to the page."""
    tags = max(node.tags, 1)
    link_tags = max(node.link_tags, 1)
    link_chars = max(node.link_chars, 1)
    plain_chars = max(node.chars - node.link_chars, 1)
    expected_link_chars = node.chars * max(body.link_chars, 1) / body.chars
    base = math.log(
        node.chars / plain_chars * link_chars + expected_link_chars + math.e
    )
    return (
        node.chars / tags * math.log(node.chars / link_chars * tags / link_tags, base)
    )


def select_content(nodes: list[Node]) -> tuple[set[Node], set[Node]]:
    """Return the subtrees that make up the article and the nodes to exclude from them."""
    penalized = set()
    for node in nodes:
        if node.suspect or node.parent in penalized:
            penalized.add(node)
    headings = [node for node in nodes if node.tag in ("h1", "h2") and node.density]
    headings.sort(key=lambda node: node in penalized)
    headlines = {node for node in headings if node.tag == "h1"} or set(headings[:1])
    titled_nodes = set()
    for parent in {node.parent for node in headlines}:
        # A headline's body text is either directly in its parent or inside its next sibling.
        siblings = [node for node in parent.children if node.density]
        titled_nodes.update(
            next_node for node, next_node in pairwise(siblings) if node in headlines
        )
        if any(node.tag in ("p", "") for node in siblings):
            titled_nodes.add(parent)

    threads = {
        node: entries for node in nodes if (entries := find_thread_entries(node))
    }

    def score_node(node: Node) -> float:
        # Boost nodes in an article or under a headline so they outrank a somewhat longer thread.
        bonus = (
            4 if node in titled_nodes or (node.article and node not in threads) else 1
        )
        penalty = 4 if node in penalized else 1
        return node.density_sum * bonus / penalty if node.tag in CONTAINER_TAGS else 0

    best_node = max(nodes, key=score_node)
    path = [best_node]
    while path[-1].parent:
        path.append(path[-1].parent)
    path_nodes = set(path)
    threshold = min(node.density for node in path)

    # The headline may come shortly before the body, separated by a lead or earlier sections.
    larger_ancestors = [
        parent for node, parent in pairwise(path) if parent.chars > node.chars
    ]
    preceding_nodes = nodes[
        [best_node, *larger_ancestors][:3][-1].start : best_node.start
    ]
    nearby_nodes = nodes[best_node.start : best_node.end] + preceding_nodes[::-1]
    headline = next((node for node in nearby_nodes if node in headlines), None)
    selected = {best_node}
    if headline:
        # Keep paragraphs directly under the headline, regardless of length.
        containers = {
            headline.parent,
            *(node for node in path if node.start > headline.start),
        }
        containers.add(next(node for node in path if node.start < headline.start))
        for node in nodes[headline.start :]:
            is_text = node.tag in PROSE_TAGS or node.tag not in BLOCK_TAGS
            if is_text and node.parent in containers and node not in path_nodes:
                selected.add(node)

    def get_block_tags(node: Node) -> set[str]:
        return {
            elem.tag
            for elem in nodes[node.start + 1 : node.end]
            if elem.tag in BLOCK_TAGS
        }

    content_tags = (get_block_tags(best_node) | PROSE_TAGS) - HEADING_TAGS
    for current in path[:-1]:
        is_section = current.tag == "article" or (
            current is best_node and (current.words or current.tag == "section")
        )
        # When the article fills nearly the whole page, the threshold is its own average density,
        # which would exclude adjacent text just for having shorter paragraphs.
        relax_threshold = current.chars == best_node.chars and not best_node.article
        candidates = [
            node for node in current.parent.children if node.chars and not node.dropped
        ]
        for previous, sibling in pairwise([current, *candidates]):
            same_markup = (sibling.tag, sibling.words) == (current.tag, current.words)
            if sibling is current or (
                sibling.suspect and not (same_markup or current.parent.article)
            ):
                continue
            if (same_markup and is_section) or (
                current.parent.article and has_prose(sibling)
            ):
                selected.add(sibling)
            elif sibling.density >= threshold or (
                relax_threshold and has_prose(sibling)
            ):
                # After the lead, a continuation must use prose tags or the article's block tags,
                # and either follow a heading or be at least as long as its average element. This
                # filters out notices and footers.
                follows_heading = previous.tag in HEADING_TAGS
                is_continuation = content_tags & (
                    {sibling.tag} & PROSE_TAGS | get_block_tags(sibling)
                ) and (
                    follows_heading
                    or sibling.chars >= best_node.chars / max(best_node.tags, 1)
                )
                if headline and sibling.start < best_node.start:
                    is_continuation = sibling.end > headline.start
                if is_continuation or sibling.tag == "article":
                    selected.update(
                        [sibling, previous] if follows_heading else [sibling]
                    )

    # Keep threads whose average entry is at least as long as the article's longest block: those
    # entries are article sections with linked titles.
    block_lengths = [
        node.chars
        for node in best_node.children
        if node.density and node not in threads
    ]
    max_block_length = max(block_lengths, default=0)
    excluded = {
        thread
        for thread, entries in threads.items()
        if thread not in path_nodes and thread.chars / len(entries) < max_block_length
    }
    boilerplate_candidates = (
        node for node in nodes if node.suspect and node not in path_nodes
    )
    return selected, excluded | {
        node for node in boilerplate_candidates if not is_dense_prose(node, best_node)
    }


def main_text(html: str | None) -> str:
    """Extract the article text from a page, one block per line."""
    nodes = PageTree(html or "").nodes
    body = nodes[0]
    compute_subtree_stats(nodes)
    for node in nodes[1:]:
        node.dropped = node.dropped or node.parent.dropped or is_boilerplate(node)
        node.suspect = is_boilerplate_candidate(node)
    compute_subtree_stats(nodes)
    for node in nodes:
        if node.chars and not node.dropped:
            node.density = composite_density(node, body)
            if node.parent:
                node.parent.density_sum += node.density

    selected, excluded = select_content(nodes)
    blocks, block_ends = [[]], set()
    for node in nodes:
        if node.tag in BLOCK_TAGS or node.start in block_ends:
            blocks.append([])
        if node.tag in BLOCK_TAGS:
            block_ends.add(node.end)
        if node.dropped or node in excluded or is_link_block(node):
            selected.discard(node)
        elif node in selected or node.parent in selected:
            selected.add(node)
            blocks[-1].append(node.text)
    return "\n".join(
        filter(None, (" ".join("".join(block).split()) for block in blocks))
    )


def extract_main_text(pages_df: DataFrame) -> DataFrame:
    """Replace the ``html`` column with ``text``, the page's article without markup.

    Scripts, hidden elements and anything whose tag or role marks it as a menu, header, footer,
    sidebar or form are removed first; the rest is selected by text density. A class or id that
    suggests boilerplate penalizes an element, but doesn't remove dense prose from the article
    unless it indicates reader comments. Character references are decoded, whitespace within a block
    is collapsed, and blocks (also split at ``<br>``) are joined with newlines in document order.

    Null pages and pages without an article give an empty string. Malformed markup is repaired, and
    there is no limit on page length or depth. Ties between containers go to the first one. Returns
    one row per input row; empty input gives an empty DataFrame. Other columns pass through; an
    existing ``text`` column is overwritten.
    """

    @arrow_udf("string")
    def extract(html_batch: pa.Array) -> pa.Array:
        return pa.array([main_text(html.as_py()) for html in html_batch], pa.string())

    return pages_df.withColumn("text", extract(col("html").cast("string"))).drop("html")


def page_texts(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the main text of every page, with its length in code points."""
    pages_df = spark.read.parquet(f"{input_dir}/pages.parquet")

    return extract_main_text(pages_df).select(
        "page_id", "url", "text", length("text").cast("long").alias("n_chars")
    )
