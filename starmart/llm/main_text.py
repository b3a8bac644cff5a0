"""Extract the main text of web pages using their line-block distribution.

With the markup stripped, an article is a dense span of long lines. The text length summed over a
sliding window of lines rises sharply at the start of such a span and drops to zero at its end.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from starmart.llm.html_lines import Line, extract_page_lines
from starmart.llm.rows import text_or_empty
from starmart.llm.tasks import map_texts

WINDOW_LINES = 3
MIN_SPAN_START_LENGTH = 80
# Multiplies a span's score, once for a title and once for an `article` element.
TITLE_WEIGHT = 4


def with_main_text(
    pages: DataFrame,
    window_lines: int = WINDOW_LINES,
    surge_length: int = MIN_SPAN_START_LENGTH,
) -> DataFrame:
    """Add a `text` column with the article extracted from the full `html`, without a shuffle.

    Blocks are joined by line feeds, with character references decoded and whitespace collapsed.
    Malformed markup is parsed on a best-effort basis. A null or boilerplate-only page yields an
    empty string. Ties between spans go to the first one, and identical pages produce identical
    text.
    """
    extract = partial(_extract_main_texts, window_lines, surge_length)
    return pages.withColumn("text", map_texts(extract, "string", text_or_empty("html")))


def find_dense_spans(
    lengths: np.ndarray, window_lines: int, surge_length: int
) -> list[slice]:
    """Return slices of text-dense lines, based on sliding-window sums of `lengths`.

    A span starts at a line whose window sum reaches `surge_length`, or the page's maximum if that
    is lower. It ends at the next window with no text.
    """
    sums = np.convolve(np.append(lengths, 0), np.ones(window_lines, int))[
        window_lines - 1 :
    ]
    starts = np.flatnonzero(
        (sums[:-1] >= min(surge_length, sums.max())) & (lengths > 0)
    )
    gaps = np.flatnonzero(sums == 0)
    ends, first_indices = np.unique(
        gaps[np.searchsorted(gaps, starts)], return_index=True
    )
    return list(map(slice, starts[first_indices], ends))


def _extract_main_texts(
    window_lines: int, surge_length: int, pages: pa.Array
) -> pa.Array:
    texts = [
        _extract_main_text(html, window_lines, surge_length)
        for html in pages.to_pylist()
    ]
    return pa.array(texts, pa.string())


def _extract_main_text(html: str, window_lines: int, surge_length: int) -> str:
    """Return the text of the top-scoring span and any spans sharing its container or title."""
    lines = extract_page_lines(html)
    # Boost title and article lines so that they can start a span regardless of length.
    is_title_or_article = np.array(
        [line.is_title or line.in_article for line in lines], bool
    )
    lengths = np.array([line.prose for line in lines], int)
    lengths[is_title_or_article & (lengths > 0)] += surge_length
    spans = _find_candidate_spans(lines, lengths, window_lines, surge_length)
    if not spans:
        return ""
    main_line = _longest_line(max(spans, key=_score_span))
    # Also boost lines under the top-scoring span's title, including those in nested containers.
    if main_line.story >= 0 and not main_line.in_article:
        in_story = np.array([line.story == main_line.story for line in lines], bool)
        lengths[in_story & (lengths > 0)] += surge_length
        spans = _find_candidate_spans(lines, lengths, window_lines, surge_length)
    article_spans = (
        span for span in spans if _is_same_article(_longest_line(span), main_line)
    )
    return "\n".join(line.text for span in article_spans for line in span if line.text)


def _find_candidate_spans(
    lines: list[Line], lengths: np.ndarray, window_lines: int, surge_length: int
) -> list[list[Line]]:
    """Return dense spans, extended back to the previous gap over their container's short lines."""
    spans = []
    for bounds in find_dense_spans(lengths, window_lines, surge_length):
        start = bounds.start
        container = lines[bounds.start].box
        for i in reversed(range(bounds.start)):
            if start - i > window_lines or (lengths[i] and lines[i].box != container):
                break
            if lengths[i]:
                start = i
        spans.append(lines[start : bounds.stop])
    return spans


def _score_span(stretch: list[Line]) -> tuple[bool, int]:
    has_title = any(line.is_title for line in stretch)
    in_article = any(line.in_article for line in stretch)
    prose_length = sum(line.prose for line in stretch)
    return has_title and in_article, prose_length * TITLE_WEIGHT ** (
        has_title + in_article
    )


def _longest_line(stretch: list[Line]) -> Line:
    return max(stretch, key=lambda line: line.prose)


def _is_same_article(line: Line, other: Line) -> bool:
    return line.box == other.box or line.story == other.story >= 0
