"""Detect licence texts and notices using the Dice coefficient of their word bigrams.

A licence is rarely an entire document, so templates are compared with the document, each paragraph,
line and sentence, and every word span within a template's size bounds, wherever it starts and ends.
Three pruning rules skip most comparisons without losing a match. A passage can only reach the
threshold against templates of similar size. It must share enough of a template's bigrams to contain
at least one of the template's longest words. Extending a span with an adjacent template bigram
never lowers its score, so spans are built from whole segments of consecutive matching bigrams.

The scan uses only built-in Spark functions and runs in a single pass without a shuffle.
"""

import json
import math
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from spokework.frames import create_local_df, select_without_pushdown
from spokework.llm.license_templates import TEMPLATES
from spokework.llm.texts import select_id_and_text

MAX_TEMPLATE_CHARS = 8_000_000

_WORD = r"[\p{L}\p{N}]+"
# Delimiter patterns, in order: paragraph, line, sentence, and sentence or line.
_PASSAGE_DELIMITERS = (r"\n[^\p{L}\p{N}\n]*\n", r"\n", r"[.!?]\s", r"[.!?]\s|\n")
_TEMPLATE_TYPE = "array<struct<license: string, bigrams: array<string>, fewest: int, most: int, longest: int>>"
_EPSILON = 1e-9


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[tuple[str, str]] = TEMPLATES,
    threshold: float = 0.8,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return `doc_id`, the best `license`, its `dice` score and all matched `licenses` per row.

    `templates` contains (licence id, text) pairs. Each passage is matched to its most similar
    template if their Dice coefficient reaches `threshold`; ties are broken by licence name.
    Matching ignores case, punctuation and whitespace, and treats "licence" as "license".

    A word span that starts or ends away from a line or sentence boundary is scored as at least the
    size of the template. Otherwise, truncating the name of an unknown licence would turn its notice
    into a false positive. A span that is at least half covered by better spans is suppressed, so
    one licence does not also match similarly worded ones.

    Texts are scanned in full, regardless of length. Texts with no match, including null or empty
    ones, get a null `license` and `dice` and an empty `licenses` array. Null ids and duplicate rows
    are preserved, and empty input gives empty output.
    """
    if not 0 < threshold <= 1:
        raise ValueError("threshold must be above 0 and at most 1")
    if sum(len(text) for _, text in templates) > MAX_TEMPLATE_CHARS:
        raise ValueError(
            f"Templates go to every task and may have {MAX_TEMPLATE_CHARS} characters"
        )
    compiled, keywords = _compile_templates(docs.sparkSession, templates, threshold)
    text = F.col("text")

    def find_matches(candidates: Column) -> Column:
        matches = F.concat(
            _match_passages(text, candidates, keywords, threshold),
            _match_word_spans(text, candidates, threshold),
        )
        return F.when(F.size(candidates) > 0, matches)

    matches = _let(_filter_candidate_templates(text, compiled), find_matches)
    match_columns = {
        "matches": F.when(F.arrays_overlap(_tokenize(text), keywords), matches)
    }

    best_match = F.array_min("matches")
    licenses = F.sort_array(F.array_distinct("matches.license"))
    return select_without_pushdown(
        select_id_and_text(docs, id_column, text_column), ["doc_id"], match_columns
    ).select(
        "doc_id",
        best_match["license"].alias("license"),
        (-best_match["negated_dice"]).alias("dice"),
        F.coalesce(licenses, F.array()).alias("licenses"),
    )


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` once even if a higher-order function uses it."""
    return F.transform(F.array(value), body)[0]


def _slice_array(values: Column, first: Column, last: Column) -> Column:
    """Return elements `first` to `last` inclusive. `slice` would copy the whole array each time."""
    return F.transform(F.sequence(first, last), lambda i: values[i])


def _tokenize(text: Column) -> Column:
    normalized = F.replace(F.lower(text), F.lit("licenc"), F.lit("licens"))
    return F.regexp_extract_all(normalized, F.lit(_WORD), 0)


def _positional_bigrams(words: Column) -> Column:
    """Return the bigram starting at each word, with null for the last word."""
    return F.transform(
        words, lambda word, i: F.concat(word, F.lit(" "), F.get(words, i + 1))
    )


def _distinct_bigrams(words: Column) -> Column:
    return F.array_distinct(F.array_compact(_positional_bigrams(words)))


def _filter_candidate_templates(text: Column, templates: Column) -> Column:
    """Return the templates that share enough bigrams with the full text to allow a match."""
    shared_bigrams = F.array_intersect(
        _let(_tokenize(text), _distinct_bigrams), F.flatten(templates["bigrams"])
    )

    def filter_by_overlap(bigrams: Column) -> Column:
        return F.filter(
            templates,
            lambda t: F.size(F.array_intersect(t["bigrams"], bigrams)) >= t["fewest"],
        )

    return _let(shared_bigrams, filter_by_overlap)


def _match_passages(
    text: Column, templates: Column, keywords: Column, threshold: float
) -> Column:
    """Match the full text and each paragraph, line and sentence against the templates."""
    passages = F.array_distinct(
        F.concat(
            F.array(text),
            *(F.split(text, delimiter) for delimiter in _PASSAGE_DELIMITERS),
        )
    )
    candidates = F.filter(
        F.transform(passages, _tokenize),
        lambda words: F.arrays_overlap(words, keywords),
    )
    passage_bigrams = F.transform(candidates, _distinct_bigrams)
    best_matches = F.transform(
        passage_bigrams, lambda bigrams: _find_best_template(bigrams, templates)
    )
    return F.filter(best_matches, lambda match: -match["negated_dice"] >= threshold)


def _find_best_template(bigrams: Column, templates: Column) -> Column:
    """Return the best match among templates whose size bounds fit the passage, or null if none."""

    def score_template(template: Column) -> Column:
        shared_count = F.size(F.array_intersect(bigrams, template["bigrams"]))
        dice = 2 * shared_count / (F.size(bigrams) + F.size(template["bigrams"]))
        return F.struct(
            (-dice).alias("negated_dice"), template["license"].alias("license")
        )

    candidates = F.filter(
        templates, lambda t: F.size(bigrams).between(t["fewest"], t["most"])
    )
    return F.array_min(F.transform(candidates, score_template))


def _match_word_spans(text: Column, templates: Column, threshold: float) -> Column:
    """Match word spans, which may fall within one sentence or cover multiple paragraphs."""

    def compute_margins(words: Column) -> Column:
        last = F.size(words) - 1
        return F.transform(
            words, lambda _, i: F.struct(i.alias("left"), (last - i).alias("right"))
        )

    def index_document(passages: Column) -> Column:
        """Return each word's bigram and its word distances to both line or sentence boundaries."""
        return F.struct(
            _let(F.flatten(passages), _positional_bigrams).alias("pairs"),
            F.flatten(F.transform(passages, compute_margins)).alias("margins"),
        )

    def find_spans(doc: Column) -> Column:
        return F.flatten(
            F.transform(templates, lambda t: _find_matching_spans(doc, t, threshold))
        )

    passages = F.transform(F.split(text, _PASSAGE_DELIMITERS[-1]), _tokenize)
    spans = _let(
        F.sort_array(_let(_let(passages, index_document), find_spans)),
        _suppress_overlapping_spans,
    )
    return F.transform(
        spans,
        lambda span: F.struct(
            *(span[name].alias(name) for name in ("negated_dice", "license"))
        ),
    )


def _find_hit_segments(doc: Column, template: Column) -> Column:
    """Find segments of consecutive template bigrams, split at line and sentence boundaries.

    Each segment holds its `first` and `last` positions and the cumulative hit counts excluding
    (`before`) and including (`through`) the segment.
    """

    def split_segments(hits: Column) -> Column:
        def get_segment_start(pos: Column, i: Column) -> Column:
            margin = doc["margins"][pos]
            is_consecutive = F.get(hits, i - 1).eqNullSafe(pos - 1)
            return F.when(
                ~is_consecutive | (margin["left"] == 0) | (margin["right"] == 0), i
            )

        def build_segment(start: Column, stop: Column) -> Column:
            bounds = hits[start].alias("first"), hits[stop - 1].alias("last")
            return F.struct(*bounds, start.alias("before"), stop.alias("through"))

        return _map_ranges(hits, get_segment_start, build_segment)

    template_bigrams = template["bigrams"]
    hit_positions = F.transform(
        doc["pairs"],
        lambda bigram, pos: F.when(F.array_contains(template_bigrams, bigram), pos),
    )
    return _let(F.array_compact(hit_positions), split_segments)


def _map_ranges(values: Column, get_start: Callable, map_range: Callable) -> Column:
    """Split an array at the indexes from `get_start` and call `map_range(start, stop)` on each."""

    def apply(starts: Column) -> Column:
        return F.transform(
            starts,
            lambda start, i: map_range(
                start, F.coalesce(F.get(starts, i + 1), F.size(values))
            ),
        )

    return _let(F.array_compact(F.transform(values, get_start)), apply)


def _find_matching_spans(doc: Column, template: Column, threshold: float) -> Column:
    """Find spans of segments that reach `threshold` and outscore shorter ones with that start."""

    def keep_improving_spans(runs: Column) -> Column:
        def improves_score(span: Column, i: Column) -> Column:
            shorter_spans = F.slice(runs, 1, i)
            return F.forall(
                shorter_spans,
                lambda other: span["negated_dice"] < other["negated_dice"],
            )

        return F.filter(runs, improves_score)

    def find_spans(segments: Column) -> Column:
        def find_spans_from(start: Column, i: Column) -> Column:
            def in_bounds(end: Column) -> Column:
                has_enough_hits = end["through"] - start["before"] >= template["fewest"]
                return has_enough_hits & (
                    end["first"] - start["last"] < template["longest"]
                )

            max_index = F.least(i + template["longest"], F.size(segments) - 1)
            ends = F.filter(_slice_array(segments, i, max_index), in_bounds)
            spans = F.transform(
                ends, lambda end: _run(doc, template, start["first"], end["last"])
            )
            return _let(
                F.filter(spans, lambda span: -span["negated_dice"] >= threshold),
                keep_improving_spans,
            )

        return F.flatten(F.transform(segments, find_spans_from))

    return _let(_find_hit_segments(doc, template), find_spans)


def _run(doc: Column, template: Column, first: Column, last: Column) -> Column:
    """Score a span as is or expanded to line or sentence boundaries, whichever scores higher."""

    def get_span_bigrams(start: Column, end: Column) -> Column:
        return F.array_distinct(_slice_array(doc["pairs"], start, end))

    left = doc["margins"][first]["left"]
    right = doc["margins"][last + 1]["right"]
    expanded_size = F.when(
        left + right < template["longest"],
        F.size(get_span_bigrams(first - left, last + right)),
    )
    template_size = F.size(template["bigrams"])

    def score_span(bigrams: Column) -> Column:
        shared_count = F.size(F.array_intersect(bigrams, template["bigrams"]))
        dice = (
            2
            * shared_count
            / (
                F.least(F.greatest(F.size(bigrams), template_size), expanded_size)
                + template_size
            )
        )
        return F.struct(
            first.alias("first"),
            last.alias("last"),
            (-dice).alias("negated_dice"),
            (first - last - 1).alias("negated_length"),
            template["license"].alias("license"),
        )

    return _let(get_span_bigrams(first, last), score_span)


def _suppress_overlapping_spans(runs: Column) -> Column:
    """Drop spans that are at least half covered by higher-ranked selected spans.

    `runs` must be sorted by position. Each group of overlapping spans is resolved independently,
    in descending order of Dice coefficient and length.
    """

    def to_sort_key(span: Column) -> Column:
        sort_fields = ("negated_dice", "negated_length", "license", "first", "last")
        return F.struct(*(span[name].alias(name) for name in sort_fields))

    def append_if_low_overlap(selected: Column, span: Column) -> Column:
        def add_overlap(total: Column, other: Column) -> Column:
            start = F.greatest(span["first"], other["first"])
            return total + F.greatest(
                F.least(span["last"], other["last"]) - start + 1, F.lit(0)
            )

        has_low_overlap = (
            2 * F.aggregate(selected, F.lit(0), add_overlap) < -span["negated_length"]
        )
        return F.when(has_low_overlap, F.concat(selected, F.array(span))).otherwise(
            selected
        )

    def resolve_group(start: Column, stop: Column) -> Column:
        group = F.sort_array(
            F.transform(_slice_array(runs, start, stop - 1), to_sort_key)
        )
        return _let(
            group,
            lambda spans: F.aggregate(
                spans, F.slice(spans, 1, 1), append_if_low_overlap
            ),
        )

    def resolve_all_groups(end_positions: Column) -> Column:
        def get_group_start(span: Column, i: Column) -> Column:
            return F.when((i == 0) | (span["first"] > F.get(end_positions, i - 1)), i)

        return F.flatten(_map_ranges(runs, get_group_start, resolve_group))

    return _let(F.sort_array(runs["last"]), resolve_all_groups)


def _compile_templates(
    spark: SparkSession, templates: Sequence[tuple[str, str]], threshold: float
) -> tuple[Column, Column]:
    """Return literal columns of the templates with their size bounds and of prefilter keywords.

    Every match contains at least one keyword. Reaching a Dice coefficient of t against a template
    with n bigrams requires at least n * t / (2 - t) shared bigrams and allows at most
    n * (2 - t) / t bigrams in total. The same upper bound, counting duplicate bigrams, gives the
    maximum span length (`longest`).
    """
    templates_df = create_local_df(
        spark, templates, StructType.fromDDL("license string, text string")
    )
    ratio = threshold / (2 - threshold)
    compiled = []
    keywords = set()
    templates_df = templates_df.select(
        "license", _tokenize(F.col("text")).alias("words")
    )
    templates_df = templates_df.select(
        "license", _distinct_bigrams(F.col("words")), F.size("words")
    )
    for license_id, bigrams, word_count in templates_df.collect():
        min_bigrams = max(1, math.ceil(len(bigrams) * ratio - _EPSILON))
        max_bigrams = math.floor(len(bigrams) / ratio + _EPSILON)
        max_span_length = math.floor(max(word_count - 1, 0) / ratio + _EPSILON)
        bounds = {
            "fewest": min_bigrams,
            "most": max_bigrams,
            "longest": max_span_length,
        }
        compiled.append({"license": license_id, "bigrams": bigrams, **bounds})
        longer_words = sorted(
            (max(bigram.split(), key=len) for bigram in bigrams), key=len
        )
        keywords.update(longer_words[min_bigrams - 1 :])
    return (
        F.from_json(F.lit(json.dumps(compiled)), _TEMPLATE_TYPE),
        F.from_json(F.lit(json.dumps(sorted(keywords))), "array<string>"),
    )
