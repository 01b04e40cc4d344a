"""Main text extraction from web pages using wrapper induction.

Each host's pages are hash-partitioned into cohorts of a few dozen, so a large host is split into
many small tasks and every page contributes to the wrapper used to extract it. In the aligned DOM
trees, text repeated across pages is the site template, and slots whose text varies are content.

Ads, comments and link lists also vary, so a varying slot is excluded if its markup identifies it as
boilerplate, if it is mostly links, or if it is outside the region with most of the varying text.
"""

from collections import Counter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, coalesce, length, lit, pmod, struct, xxhash64

from orderlake.llm.dom import Node, parse_page
from orderlake.llm.frames import KeyedRows, text_or_empty
from orderlake.llm.tree_matching import PROSE_TAGS, assign_slots
from orderlake.llm.url_filter import extract_host
from orderlake.operators.joins import lookup_join
from orderlake.session import checkpoint_to_storage

# Template text must appear in these minimum shares of the pages with its slot and of the cohort.
_TEMPLATE_SLOT_SHARE = 0.8
_TEMPLATE_COHORT_SHARE = 0.2
_MAIN_REGION_SHARE = 0.6
_ARTICLE_SHARE = 0.25


def extract_main_text(pages: DataFrame, cohort_pages: int = 32) -> DataFrame:
    """Replace ``html`` in ``(page_id, url, html)`` rows with ``text`` and ``n_chars``.

    The text has one line per block, with character references decoded and whitespace collapsed.
    Null, empty or boilerplate-only HTML yields empty text; malformed markup is parsed on a
    best-effort basis. Pages without a host are treated as one site. Duplicate pages and rows count
    once per cohort, so they keep their text, as does the only page of a host.
    """
    passthrough = struct(
        *(f"`{name}`" for name in pages.drop("html", "text", "n_chars").columns)
    )
    rows = KeyedRows(pages, "page_id", "html").select(
        passthrough.alias("row"),
        extract_host("url").alias("host"),
        text_or_empty("html"),
    )
    n_cohorts = ceil(F.count("*") / cohort_pages).alias("cohorts")
    large_hosts = checkpoint_to_storage(
        rows.groupBy("host").agg(n_cohorts).filter("cohorts > 1")
    )
    cohort = pmod(xxhash64("key"), coalesce("cohorts", lit(1)))

    def extract_cohort(table: pa.Table) -> pa.Table:
        table = table.take(table["key"].to_numpy().argsort())
        texts = extract_site(table["text"].to_pylist())
        return pa.table({"row": table["row"], "text": pa.array(texts, pa.string())})

    return (
        lookup_join(rows, large_hosts, ["host"], "left")
        .withColumn("cohort", cohort)
        .groupBy("host", "cohort")
        .applyInArrow(extract_cohort, rows.select("row", "text").schema.toNullable())
        .select("row.*", "text", length("text").cast("long").alias("n_chars"))
    )


def extract_site(htmls: list[str]) -> list[str]:
    """Extract the main text of each page in a list of pages from one site."""
    pages = {html: parse_page(html) for html in dict.fromkeys(htmls)}
    template = _SiteTemplate(list(pages.values()))
    texts = {html: template.main_text(page) for html, page in pages.items()}
    return [texts[html] for html in htmls]


class _SiteTemplate:
    """Template text and per-slot content statistics inferred from a cohort's aligned pages."""

    def __init__(self, pages: list[Node]):
        assign_slots(pages)
        distinct_pages = {
            tuple(run.text for run in runs): runs for runs in map(Node.runs, pages)
        }
        articles = (article for page in pages for article in _find_articles(page))
        article_slots = {run.slot for article in articles for run in article.runs()}
        self._constant = _find_template_texts(
            list(distinct_pages.values()), article_slots
        )

        chars, link_chars = Counter(), Counter()
        for runs in distinct_pages.values():
            for run in runs:
                if (run.slot, run.text) not in self._constant:
                    chars[run.slot] += len(run.text)
                    link_chars[run.slot] += run.link_chars
        self._link_lists = {
            slot for slot in chars if 2 * link_chars[slot] > chars[slot]
        }
        self._varying = Counter()
        for slot in chars.keys() - self._link_lists:
            for depth in range(len(slot) + 1):
                self._varying[slot[:depth]] += chars[slot]

    def main_text(self, page: Node) -> str:
        blocks = list(page.walk(skip_furniture=True))
        region = self._main_region(page, blocks)
        content = {
            run
            for part in region
            for run in part.runs()
            if run.slot not in self._link_lists
        }
        titles = [
            node for part in region for node in part.walk(True) if node.tag == "h1"
        ]
        if not titles and self._constant:
            titles = [node for node in blocks if node.tag == "h1"]
        content.update(run for title in titles for run in title.runs())
        runs = (node for node in blocks if node in content)
        return "\n".join(
            run.text for run in runs if (run.slot, run.text) not in self._constant
        )

    def _main_region(self, page: Node, blocks: list[Node]) -> list[Node]:
        """Return the main ``<article>`` nodes, or the deepest blocks with most varying text."""
        if articles := _find_articles(page):
            best = max(articles, key=self._weight)
            has_title = any(node.tag == "h1" for node in best.walk())
            if has_title or self._weight(best) >= _ARTICLE_SHARE * self._weight(page):
                return [node for node in articles if node.slot == best.slot]
        node = next((block for block in blocks if block.tag == "main"), page)
        while children := [
            c for c in node.children if not c.furniture and self._weight(c)
        ]:
            best = max(children, key=self._weight)
            parts = [c for c in children if c is best or _is_continuation(best, c)]
            weight = sum(self._varying[slot] for slot in {part.slot for part in parts})
            has_prose = node is not page and any(c.tag in PROSE_TAGS for c in children)
            is_prose = best.tag in PROSE_TAGS or best.tag in ("", "h1")
            if (
                has_prose
                or is_prose
                or weight < _MAIN_REGION_SHARE * self._weight(node)
            ):
                break
            parts = [c for c in children if c in parts or c.tag == "h1"]
            if len(parts) > 1:
                return parts
            node = best
        return [node]

    def _weight(self, node: Node) -> int:
        return self._varying[node.slot]


def _is_continuation(block: Node, sibling: Node) -> bool:
    """Return whether two blocks belong to the same text, such as sections of an article."""
    same_markup = (block.tag, block.names) == (sibling.tag, sibling.names)
    return (
        sibling.slot == block.slot
        or same_markup
        and (block.tag == "section" or bool(block.names))
    )


def _find_articles(page: Node) -> list[Node]:
    return [node for node in page.walk(skip_furniture=True) if node.tag == "article"]


def _find_template_texts(pages: list[list[Node]], article_slots: set) -> set[tuple]:
    """Return the ``(slot, text)`` pairs that belong to the site template.

    The criteria are stricter inside ``<article>`` elements: two pages may share a line by chance,
    and if most of the article text is shared, the pages are versions of the same article.
    """
    slot_counts = Counter(slot for runs in pages for slot in {run.slot for run in runs})
    text_counts = Counter(
        pair for runs in pages for pair in {(run.slot, run.text) for run in runs}
    )
    min_pages = max(2, _TEMPLATE_COHORT_SHARE * len(pages))
    template_texts = {
        (slot, text)
        for (slot, text), count in text_counts.items()
        if count >= min_pages and count >= _TEMPLATE_SLOT_SHARE * slot_counts[slot]
        if count > 2 or slot not in article_slots
    }
    article_chars = Counter()
    for (slot, text), count in text_counts.items():
        if slot in article_slots:
            article_chars[(slot, text) in template_texts] += count * len(text)
    if article_chars[True] > article_chars[False]:
        return {
            (slot, text) for slot, text in template_texts if slot not in article_slots
        }
    return template_texts
