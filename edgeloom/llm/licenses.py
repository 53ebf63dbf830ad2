"""Detect licence statements in documents using only Spark column expressions, with no shuffle.

Each text is tokenised once and its bigrams are indexed by position. A candidate *span* starts and ends
on a bigram of the template (a *hit*), can occur anywhere in the text, and is at most twice the
template's length. Its Dice coefficient is 2 s / (s + f + t), where s counts distinct shared bigrams, f
the span's unmatched bigrams, and t the template's bigrams. Three exact filters prune most of the work:

- *Keyword prefilter.* A match can miss only a limited number of template bigrams, so it must contain
  one of a few keywords. Documents with none of them are skipped.
- *Overlap bound.* A span cannot share more bigrams than the whole document, which rules out most templates.
- *Prefix counts.* A hit's index is the number of hits before it, so two subtractions give a span's hit
  and unmatched counts. Bigrams are read only for spans that could still match.

Some licences differ by a single word, so a match must also contain exactly the template's discriminative
words, in order, and must not be negated. When matches overlap, the one with the highest fit score is kept.
"""

from __future__ import annotations

import itertools
import json
import re
from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass

import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_compact,
    array_contains,
    array_distinct,
    array_except,
    array_intersect,
    array_join,
    array_max,
    array_prepend,
    arrays_overlap,
    call_function,
    coalesce,
    expr,
    flatten,
    forall,
    from_json,
    get,
    greatest,
    inline,
    least,
    lit,
    lower,
    regexp_extract_all,
    replace,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from edgeloom.llm.license_templates import (
    DISCRIMINATIVE_WORDS,
    VERSIONS,
    LicenseTemplate,
    build_standard_templates,
)

# Words too common to be useful in the prefilter.
STOP_WORDS = frozenset(
    "a all an and any as at be by for from in is it of on or other shall that the this to under with work".split()
)
# "Version 2.0", "v2" and "2" yield the same token; "NonCommercial" yields two. A clause-final "not" keeps its punctuation.
WORD_PATTERN = (
    r"(?:v(?:ersion)?\W+(?=[0-9])|v(?=[0-9]))?"
    r"([0-9]+(?:\.[1-9][0-9]*)?|no(?:t[.,;:!?]|n(?=commercial)|(?=deriv))|share(?=alike)|{letter}+)(?:\.0\b)?"
)
# A negation, followed by any words allowed between it and the negated statement.
NEGATION_PATTERN = (
    r"(?:\b(?:not|never|nor|neither|no longer)|n t)"
    r"(?: (?:be|been|being|yet|currently|made|licensed|released|distributed|available|provided|published|covered))*$"
)
NEGATION_WORDS = 5
SPARK_HASH_SEED = 42

TEMPLATE_SCHEMA = (
    "array<struct<number:bigint,license:string,category:string,length:int,halvings:array<int>,"
    "bigrams:array<bigint>,deciding:array<string>,is_versioned:boolean>>"
)
MATCH_STRUCT = (
    "struct<fit:int,dice:double,license:string,category:string,first:int,last:int>"
)
MATCH_SCHEMA = f"array<{MATCH_STRUCT}>"


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[LicenseTemplate] | None = None,
    min_percent: int = 80,
) -> DataFrame:
    """Add ``license``, ``category`` and ``dice`` for each document's best match, plus all detected ``licenses``.

    A span matches a template if their Dice coefficient is at least ``min_percent`` per cent. Matches are
    ranked by fit score (shared bigrams minus all other bigrams in the span), so a full licence outranks a
    notice. Ties are broken by the higher Dice coefficient, then by the licence name that sorts last.
    Documents with no match, including those with null or empty text, get nulls and an empty array. Texts
    are scanned in linear time and never truncated. The result depends only on the text, so duplicate rows
    and null ids need no special handling. Empty input returns no rows.
    """
    templates = build_standard_templates() if templates is None else templates
    if not 0 < min_percent <= 100 or not all(
        len(normalise_words(template.text)) > 1 for template in templates
    ):
        raise ValueError(
            "min_percent must be from 1 to 100, and a template needs two words"
        )
    prefilter_words = _literal(
        sorted(
            {
                word
                for template in templates
                for word in _select_prefilter_words(template.text, min_percent)
            }
        ),
        "array<string>",
    )
    template_records = list(itertools.starmap(_entry, enumerate(templates)))

    def find_matches(words: Column) -> Column:
        return when(
            arrays_overlap(words, prefilter_words),
            _resolve_overlapping_matches(
                _matches(words, template_records, min_percent)
            ),
        )

    normalised_text = replace(lower("text"), lit("licence"), lit("license"))
    matches = _let(
        regexp_extract_all(
            normalised_text, lit(WORD_PATTERN.format(letter=r"\p{L}")), 1
        ),
        find_matches,
    )
    # Spark evaluates a generator's argument once, regardless of how many output columns are used downstream.
    summary = inline(
        transform(
            array(coalesce(matches, array().cast(MATCH_SCHEMA))), _summarise_matches
        )
    )
    return docs.drop("license", "category", "dice", "licenses").select("*", summary)


def normalise_words(text: str) -> list[str]:
    """Tokenise a text into the normalised words used for matching."""
    return re.findall(
        WORD_PATTERN.format(letter=r"[^\W\d_]"),
        text.lower().replace("licence", "license"),
    )


def _entry(number: int, template: LicenseTemplate) -> dict:
    """Build a ``TEMPLATE_SCHEMA`` record. Multiple version-like numbers are treated as clause numbers, not versions."""
    words = normalise_words(template.text)
    is_versioned = len(VERSIONS.intersection(words)) == 1
    discriminative_words = (
        DISCRIMINATIVE_WORDS | VERSIONS if is_versioned else DISCRIMINATIVE_WORDS
    )
    return {
        "number": number,
        "license": template.license,
        "category": template.category,
        "length": len(words) - 1,
        "halvings": [2**power for power in reversed(range(len(words).bit_length()))],
        "bigrams": sorted(
            set(itertools.starmap(_hash_bigram, itertools.pairwise(words)))
        ),
        "deciding": [
            word for word in dict.fromkeys(words) if word in discriminative_words
        ],
        "is_versioned": is_versioned,
    }


def _hash_bigram(first: str, second: str) -> int:
    """Hash two words to the same value as Spark's ``xxhash64``."""
    digest = xxhash.xxh64_digest(
        second.encode(), xxhash.xxh64_intdigest(first.encode(), SPARK_HASH_SEED)
    )
    return int.from_bytes(digest, signed=True)


def _select_prefilter_words(text: str, min_percent: int) -> list[str]:
    """Select template words, preferring longer ones, such that every match must contain at least one."""
    words, prefilter_words = normalise_words(text), []
    remaining_bigrams = set(itertools.pairwise(words))
    bigram_count = len(remaining_bigrams)
    for word in sorted(
        set(words), key=lambda word: (word in STOP_WORDS, -len(word), word)
    ):
        if 200 * len(remaining_bigrams) < min_percent * (
            len(remaining_bigrams) + bigram_count
        ):
            break
        prefilter_words.append(word)
        remaining_bigrams = {
            bigram for bigram in remaining_bigrams if word not in bigram
        }
    return prefilter_words


def _literal(value: list, schema: str) -> Column:
    """Embed a list as a single constant in the query plan. Its size depends on the templates, not on the data."""
    return from_json(lit(json.dumps(value)), schema)


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` only once even if ``body`` references it inside a lambda."""
    return get(transform(array(value), body), 0)


def _reaches(
    shared_count: Column,
    unmatched_count: Column | int,
    template: Column,
    min_percent: int,
) -> Column:
    return 200 * shared_count >= min_percent * (
        shared_count + unmatched_count + size(template["bigrams"])
    )


def _matches(words: Column, template_records: list[dict], min_percent: int) -> Column:
    """Return all template matches in a non-empty word array, as ``MATCH_SCHEMA``."""
    template_bigrams = [
        (record["number"], bigram)
        for record in template_records
        for bigram in record["bigrams"]
    ]

    def build_positional_bigram(word: Column, position: Column) -> Column:
        return struct(
            position.alias("place"),
            xxhash64(word, get(words, position + 1)).alias("bigram"),
        )

    def search_templates(
        all_hits: Column, doc_bigrams: Column, discriminative_words: Column
    ) -> Column:
        def is_candidate(template: Column) -> Column:
            has_required_words = forall(
                template["deciding"],
                lambda word: array_contains(discriminative_words, word),
            )
            shared_count = size(array_intersect(doc_bigrams, template["bigrams"]))
            return has_required_words & _let(
                shared_count, lambda count: _reaches(count, 0, template, min_percent)
            )

        def match_template(template: Column) -> Column:
            # Salt each bigram with the template number so one hash set can test membership for every template.
            salt = template["number"]
            salted_hits = transform(
                all_hits,
                lambda hit: hit.withField("bigram", hit["bigram"].bitwiseXOR(salt)),
            )
            template_hits = _filter_hits_by_bigrams(
                salted_hits, (bigram ^ number for number, bigram in template_bigrams)
            )
            return _let(
                template_hits,
                lambda hits: _TemplateMatcher(
                    words, hits, template, min_percent
                ).matches(),
            )

        return flatten(
            transform(
                F.filter(_literal(template_records, TEMPLATE_SCHEMA), is_candidate),
                match_template,
            )
        )

    def match_hits(all_hits: Column) -> Column:
        feature_cols = array_distinct(all_hits["bigram"]).alias(
            "bigrams"
        ), _extract_discriminative_words(words, lit(True)).alias("words")
        return _let(
            struct(*feature_cols),
            lambda features: search_templates(
                all_hits, features["bigrams"], features["words"]
            ),
        )

    return _let(
        _filter_hits_by_bigrams(
            transform(words, build_positional_bigram),
            (bigram for _, bigram in template_bigrams),
        ),
        match_hits,
    )


def _extract_discriminative_words(words: Column, is_versioned: Column) -> Column:
    """Return the distinct discriminative words in order of first occurrence."""
    with_versions, without_versions = (
        _literal(sorted(DISCRIMINATIVE_WORDS | extra_words), "array<string>")
        for extra_words in (VERSIONS, set())
    )
    return array_intersect(
        words, when(is_versioned, with_versions).otherwise(without_versions)
    )


def _filter_hits_by_bigrams(hits: Column, bigrams: Iterable[int]) -> Column:
    """Keep hits whose bigram is in ``bigrams``. A SQL string passes thousands of literals to Spark in one call."""
    in_list = ", ".join(f"{bigram}L" for bigram in sorted(set(bigrams))) or "NULL"
    return call_function("filter", hits, expr(f"hit -> hit.bigram IN ({in_list})"))


def _slice_array(values: Column, first: Column, last: Column) -> Column:
    """Return an inclusive slice, with nulls out of bounds. Spark's ``slice`` would copy the whole array on each call."""
    return transform(sequence(first, last), lambda index: get(values, index))


@dataclass(frozen=True)
class _TemplateMatcher:
    """Find spans matching one template. ``hits`` holds its bigram occurrences (at least one), referenced by index."""

    words: Column
    hits: Column
    template: Column
    min_percent: int

    def matches(self) -> Column:
        """Return the best match for each start position, dropping any that overlap a better match."""

        def find_best_per_start(run_ends: Column) -> Column:
            return array_compact(
                transform(
                    self._edges(-1),
                    lambda start, run_index: self._best_from(
                        start, run_index, run_ends
                    ),
                )
            )

        def suppress_overlaps(matches: Column) -> Column:
            def overlaps_better_match(match: Column, index: Column) -> Column:
                radius = least(self.template["length"], size(matches))
                neighbours = _slice_array(matches, index - radius, index + radius)
                first = match["first"]
                last = match["last"]
                return (
                    array_max(
                        F.filter(
                            neighbours,
                            lambda other: (other["first"] <= last)
                            & (first <= other["last"]),
                        )
                    )
                    > match
                )

            return F.filter(
                matches, lambda match, index: ~overlaps_better_match(match, index)
            )

        return _let(_let(self._edges(1), find_best_per_start), suppress_overlaps)

    def _place(self, hit_index: Column) -> Column:
        return get(self.hits, hit_index)["place"]

    def _edges(self, step: int) -> Column:
        """Return the indices that start (``step=-1``) or end (``step=1``) a run of consecutive hits."""
        hit_indices = sequence(lit(0), size(self.hits) - 1)
        return F.filter(
            hit_indices,
            lambda index: ~self._place(index + step).eqNullSafe(
                self._place(index) + step
            ),
        )

    def _foreign(self, start: Column, end: Column) -> Column:
        return self._place(end) - self._place(start) - (end - start)

    def _reaches(self, shared_count: Column, unmatched_count: Column | int) -> Column:
        return _reaches(
            least(shared_count, size(self.template["bigrams"])),
            unmatched_count,
            self.template,
            self.min_percent,
        )

    def _best_from(self, start: Column, run_index: Column, run_ends: Column) -> Column:
        """Return the best match beginning at ``start``.

        Span length and unmatched count are monotonic, so binary search finds the last run a match can include.
        """

        def advance_search(last_run: Column, step: Column) -> Column:
            end = get(run_ends, last_run + step)
            length = self.template["length"]
            within_max_length = self._place(end) - self._place(start) < 2 * length
            return when(
                within_max_length & self._reaches(length, self._foreign(start, end)),
                last_run + step,
            ).otherwise(last_run)

        def update_best(best_match: Column, end: Column) -> Column:
            """Score a span only if its upper bound, with every hit counted as shared, reaches the best fit so far."""
            max_shared = least(end - start + 1, size(self.template["bigrams"]))
            can_prune = (
                2 * max_shared - (self._place(end) - self._place(start) + 1)
                < best_match["fit"]
            )
            return when(can_prune, best_match).otherwise(
                greatest(best_match, self._match(start, end))
            )

        def find_best_match(last_run: Column) -> Column:
            match = aggregate(
                _slice_array(run_ends, run_index, last_run),
                lit(None).cast(MATCH_STRUCT),
                update_best,
            )
            return when(self._reaches(get(run_ends, last_run) - start + 1, 0), match)

        return _let(
            aggregate(self.template["halvings"], run_index, advance_search),
            find_best_match,
        )

    def _match(self, start: Column, end: Column) -> Column:
        template = self.template
        first = self._place(start)
        last = self._place(end)
        unmatched_count = self._foreign(start, end)
        is_negated = array_join(
            _slice_array(self.words, first - NEGATION_WORDS, first - 1), " "
        ).rlike(NEGATION_PATTERN)
        has_expected_words = (
            _extract_discriminative_words(
                _slice_array(self.words, first, last + 1), template["is_versioned"]
            )
            == template["deciding"]
        )

        def score_and_verify(shared_count: Column) -> Column:
            fit = 2 * shared_count - (last - first + 1)
            dice = (
                2
                * shared_count
                / (shared_count + unmatched_count + size(template["bigrams"]))
            )
            match = struct(
                fit, dice, template["license"], template["category"], first, last
            ).cast(MATCH_STRUCT)
            return when(
                self._reaches(shared_count, unmatched_count)
                & ~is_negated
                & has_expected_words,
                match,
            )

        distinct_count = size(
            array_distinct(_slice_array(self.hits, start, end)["bigram"])
        )
        return when(
            self._reaches(end - start + 1, unmatched_count),
            _let(distinct_count, score_and_verify),
        )


def _resolve_overlapping_matches(matches: Column) -> Column:
    """Scan matches in position order, keeping the better fit whenever one overlaps the last retained match.

    Only the best match per licence is accumulated, so the aggregation state does not grow with the text.
    """

    def deduplicate_latest_license(retained: Column) -> Column:
        latest = get(retained, 0)
        same_license = F.filter(
            retained, lambda match: match["license"] == latest["license"]
        )
        return array_append(
            array_except(retained, same_license), array_max(same_license)
        )

    def merge_match(retained: Column, keyed_match: Column) -> Column:
        latest = get(retained, 0)
        match = keyed_match["match"]
        replaced = array_prepend(
            F.slice(retained, 2, size(retained)), greatest(latest, match)
        )
        next_state = when(match["first"] <= latest["last"], replaced).when(
            latest.isNull(), array(match)
        )
        return next_state.otherwise(
            array_prepend(deduplicate_latest_license(retained), match)
        )

    sorted_matches = sort_array(
        transform(matches, lambda match: struct(match["first"], match.alias("match")))
    )
    return aggregate(sorted_matches, array().cast(MATCH_SCHEMA), merge_match)


def _summarise_matches(matches: Column) -> Column:
    best_match = array_max(matches)
    licenses = sort_array(array_distinct(matches["license"])).alias("licenses")
    return struct(
        *(best_match[name].alias(name) for name in ("license", "category", "dice")),
        licenses,
    )
