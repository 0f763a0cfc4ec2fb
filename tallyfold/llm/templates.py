"""Extract the main text of web pages by removing each site's template.

Each element subtree is hashed by its text, and Spark counts the pages per host that contain each
hash. Frequent subtrees form the host's template and are removed. Frequency cannot detect
boilerplate that varies between pages, such as user comments, or any boilerplate on hosts with few
pages. Those cases are handled by heuristics based on the page's markup and layout.
"""

from collections import Counter, defaultdict
from collections.abc import Iterator, Set
from dataclasses import dataclass
from itertools import accumulate, compress

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, count, explode, greatest, lit, when
from xxhash import xxh3_64_intdigest

from tallyfold.llm.frames import enrich_from_lookup_salted, alias_columns
from tallyfold.llm.markup import Element, ParsedPage, ElementRole
from tallyfold.llm.url_filter import extract_host
from tallyfold.llm.words import iter_text_chunks
from tallyfold.llm.workers import Columns, map_batches, map_to_struct
from tallyfold.operators.joins import lookup_join
from tallyfold.runtime.scratch import checkpoint_to_files

_HASH_MASK = 2**63 - 1
_CONTAINER_TAGS = frozenset(["body", "div", "main", "section", "td"])


@dataclass(frozen=True)
class FrequencyThreshold:
    """Minimum count (`pages`) and fraction (`share`) of a host's distinct pages with a subtree."""

    pages: int
    share: float

    def reached(self) -> Column:
        """Return whether a subtree found on `pages` out of `host_pages` meets the threshold."""
        return col("pages") >= greatest(lit(self.pages), self.share * col("host_pages"))


def fit_templates(
    pages: DataFrame,
    sitewide: FrequencyThreshold = FrequencyThreshold(5, 0.5),
    rotating: FrequencyThreshold = FrequencyThreshold(3, 0.01),
) -> DataFrame:
    """Return the hashes of `sitewide` subtrees and `rotating` subtrees (e.g. ads) per `host`.

    Requires `url` and `html`. Pages are deduplicated by main text so that copies of an article are
    not mistaken for a template. Pages without a host are ignored. Each list's length is bounded by
    the host's average number of subtrees per page divided by the threshold's `share`.
    """
    outlines = map_batches(
        pages.select(extract_host(col("url")).alias("host"), "html").filter(
            "host != ''"
        ),
        _summarize_pages,
        "host STRING, body BIGINT, subtrees ARRAY<BIGINT>",
    )
    deduplicated = outlines.groupBy("host", "body").agg(
        F.min("subtrees").alias("subtrees")
    )
    distinct_pages = checkpoint_to_files(deduplicated)
    host_page_counts = distinct_pages.groupBy("host").agg(
        count("*").alias("host_pages")
    )
    frequent_subtrees = (
        distinct_pages.select("host", explode("subtrees").alias("subtree"))
        .groupBy("host", "subtree")
        .agg(count("*").alias("pages"))
        .filter(col("pages") >= min(sitewide.pages, rotating.pages))
    )
    return checkpoint_to_files(
        lookup_join(frequent_subtrees, host_page_counts, ["host"])
        .filter(sitewide.reached() | rotating.reached())
        .groupBy("host")
        .agg(
            collect_list(when(sitewide.reached(), col("subtree"))).alias("sitewide"),
            collect_list(when(~sitewide.reached(), col("subtree"))).alias("rotating"),
        )
    )


def extract_main_text(pages: DataFrame, templates: DataFrame) -> DataFrame:
    """Add `text`: the non-boilerplate blocks of `html`, in page order and joined by blank lines.

    Requires `url`, `html` and the output of `fit_templates`. Sitewide subtrees are always removed.
    Rotating subtrees are kept if they are prose, such as a paragraph quoted by several articles.

    All rows are returned. Null, empty and blank pages produce empty text, and there is no limit on
    page length or nesting depth. Extraction falls back to markup alone if the host is unknown or
    the template would remove all content. Duplicate rows get identical results. Other columns pass
    through, and an existing `text` column is overwritten.
    """

    def extract_text(template: Column) -> Column:
        inputs = col("html"), template["sitewide"], template["rotating"]
        return map_to_struct(_extract_text_batch, "text STRING", *inputs)

    join_key = {"host": extract_host(col("url"))}
    return enrich_from_lookup_salted(
        pages,
        templates,
        join_key,
        extract_text,
        pages.groupBy(*alias_columns(join_key)).count(),
    )


class _PageOutline:
    """A parsed page with subtree hashes, subtree sizes and a markup-based main content mask."""

    def __init__(self, html: bytes):
        self._page = page = ParsedPage(html.decode("utf-8-sig", errors="replace"))
        self._hashes = [xxh3_64_intdigest(block.encode()) for block in page.blocks]
        self._sums = list(accumulate(self._hashes, initial=0))
        self._sizes = list(accumulate(map(len, page.blocks), initial=0))
        self._titles = [element for element in page.elements if element.tag == "h1"]
        self._in_article = bytearray(len(page.blocks))
        self._marked = self._read_markup()

    def body(self) -> int:
        """Return a hash of the text that the markup identifies as main content."""
        return sum(compress(self._hashes, self._marked)) & _HASH_MASK

    def subtrees(self) -> list[int]:
        """Return the distinct hashes of all subtrees."""
        return sorted(set(map(self._hash, self._page.elements)))

    def main_text(self, sitewide: Set[int], rotating: Set[int]) -> str:
        """Return the text that remains after template and markup filtering."""
        keep_mask = bytearray(self._marked)
        protected_mask = bytearray(len(self._marked))
        # A sibling group is prose if any member is not in the template, or it is most of the page.
        prose_groups = set()
        group_sizes = defaultdict(int)
        for element in self._page.elements:
            group_key = _sibling_group_key(element)
            subtree_hash = self._hash(element)
            group_sizes[group_key] += self._size(element)
            if subtree_hash in sitewide:
                _set_element_flags(keep_mask, element, 0)
            elif (
                subtree_hash not in rotating
                or self._is_bulk(group_sizes[group_key])
                or element.tag == "h1"
            ):
                prose_groups.add(group_key)
        for element in reversed(self._page.elements):
            if not protected_mask[element.first] and self._hash(element) in rotating:
                may_be_widget = (
                    element.tag in _CONTAINER_TAGS
                    or not self._in_article[element.first]
                )
                is_prose = (
                    _sibling_group_key(element) in prose_groups or not may_be_widget
                )
                _set_element_flags(
                    protected_mask if is_prose else keep_mask, element, is_prose
                )

        keep_mask = keep_mask if any(keep_mask) else self._marked
        is_site_page = keep_mask != self._marked or self._titles
        if is_site_page and any(keep_mask) and not any(self._in_article):
            keep_mask = self._main_branch(keep_mask)
        return "\n\n".join(compress(self._page.blocks, keep_mask))

    def _main_branch(self, keep_mask: bytearray) -> bytearray:
        """Restrict `keep_mask` to blocks related to the container with the most direct text.

        Related blocks lie between the title and the end of that container, or belong to one of its
        ancestors or matching siblings. This excludes user comments and teasers, which each have a
        small container elsewhere on the page.
        """
        containers, sizes = self._holders(), Counter()
        for container, block in compress(
            zip(containers, self._page.blocks, strict=True), keep_mask
        ):
            sizes[container] += len(block)
        ((main, _),) = sizes.most_common(1)
        first_block = min(
            [
                main.first,
                *(title.first for title in self._titles if keep_mask[title.first]),
            ]
        )
        ancestors = _collect_ancestors([main])
        related = {
            container
            for container in sizes
            if container in ancestors
            or _sibling_group_key(container) == _sibling_group_key(main)
        }
        return bytearray(
            flag and (first_block <= block < main.end or containers[block] in related)
            for block, flag in enumerate(keep_mask)
        )

    def _holders(self) -> list[Element]:
        """Return each block's nearest enclosing container that has more than one block."""
        containers = [self._page.elements[-1]] * len(self._page.blocks)
        for element in reversed(self._page.elements):
            if element.tag in _CONTAINER_TAGS and element.end - element.first > 1:
                containers[element.first : element.end] = [element] * (
                    element.end - element.first
                )
        return containers

    def _read_markup(self) -> bytearray:
        page, by_role = self._page, defaultdict(list)
        for element in page.elements:
            if element.role is not ElementRole.PLAIN:
                by_role[element.role].append(element)
        main_ancestors = _collect_ancestors(by_role[ElementRole.MAIN])
        title_ancestors = _collect_ancestors(
            self._titles or by_role[ElementRole.ARTICLE][:1]
        )

        content_mask = bytearray([1]) * len(page.blocks)
        for element in by_role[ElementRole.CLUTTER]:
            _set_element_flags(content_mask, element, 0)
        for element in by_role[ElementRole.SUSPECT]:
            wraps_article = element in title_ancestors and self._is_bulk(
                self._size(element)
            )
            if not wraps_article and element not in main_ancestors:
                _set_element_flags(content_mask, element, 0)

        selected_role = None
        for role in (ElementRole.MAIN, ElementRole.ARTICLE):
            role_mask = bytearray(len(content_mask))
            for element in by_role[role]:
                role_mask[element.first : element.end] = content_mask[
                    element.first : element.end
                ]
            if any(role_mask):
                content_mask, selected_role = role_mask, role
        if selected_role is None:
            for element in by_role[ElementRole.HEADER]:
                _set_element_flags(content_mask, element, 0)
        if selected_role is ElementRole.ARTICLE:
            self._in_article = content_mask
        else:
            for block in set(page.link_blocks) - {
                title.first for title in self._titles
            }:
                content_mask[block] = 0
        return content_mask

    def _hash(self, element: Element) -> int:
        return self._sums[element.end] - self._sums[element.first] & _HASH_MASK

    def _size(self, element: Element) -> int:
        return self._sizes[element.end] - self._sizes[element.first]

    def _is_bulk(self, size: int) -> bool:
        return 2 * size > self._sizes[-1]


def _sibling_group_key(element: Element) -> tuple:
    return element.parent, element.tag, element.classes


def _set_element_flags(flags: bytearray, element: Element, value: int) -> None:
    flags[element.first : element.end] = bytes([value]) * (element.end - element.first)


def _collect_ancestors(elements: list[Element]) -> set[Element]:
    ancestors = set()
    for element in elements:
        while (element := element.parent) is not None and element not in ancestors:
            ancestors.add(element)
    return ancestors


def _summarize_pages(hosts: pa.Array, column: pa.Array) -> Iterator[Columns]:
    for row_slice, pages in iter_text_chunks(column):
        summaries = [
            (outline.body(), outline.subtrees()) for outline in map(_PageOutline, pages)
        ]
        yield hosts[row_slice], *zip(*summaries, strict=True)


def _extract_text_batch(
    column: pa.Array, sitewide: pa.ListArray, rotating: pa.ListArray
) -> Iterator[Columns]:
    for row_slice, pages in iter_text_chunks(column):
        templates = zip(
            pages,
            _iter_hash_sets(sitewide[row_slice]),
            _iter_hash_sets(rotating[row_slice]),
            strict=True,
        )
        yield [
            [_PageOutline(html).main_text(*template) for html, *template in templates]
        ]


def _iter_hash_sets(lists: pa.ListArray) -> Iterator[set[int]]:
    return (
        set(hashes.values.to_numpy().tolist()) if hashes.is_valid else set()
        for hashes in lists
    )
