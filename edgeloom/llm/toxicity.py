"""Score documents for toxicity, clause by clause, using the grammar in ``toxicity_grammar``.

The insult lexicon, the grammar's pattern weights and the mapping from document weight to probability
are learned from labels. A score depends only on the text, so duplicate rows and null ids need no
special handling. Null texts are scored as empty, long texts are never truncated, and empty input
produces no rows.
"""

from __future__ import annotations

import itertools
import math
import re
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, field
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, expr, greatest, lit, log, xxhash64

from edgeloom.llm.arrays import parent_indices
from edgeloom.llm.batches import OutputColumns, add_columns, map_slices
from edgeloom.llm.examples import MAX_EXAMPLES, sample_labelled_examples
from edgeloom.llm.near_duplicates import NearDuplicateConfig, find_near_duplicate_groups
from edgeloom.llm.steps import CorpusWorkspace, pack, unpack_columns
from edgeloom.llm.toxicity_grammar import (
    CLASS_BY_WORD,
    INSULT,
    LETHAL,
    PATTERN_WEIGHTS,
    RECEIVER_CONTEXTS,
    ROUGH,
    WORD,
    Grammar,
    build_abuse_grammar,
)
from edgeloom.llm.words import LETTERS_AND_DIGITS, split_words
from edgeloom.plans.skew import broadcast_if_small
from edgeloom.plans.workspace import save_with_metrics

# Common English insults that seed the lexicon before training.
SEED_INSULTS = "bastard cretin dumb fool idiot imbecile jerk loser moron pathetic scum stupid worthless"
SEED_STRENGTH = 4.0

# A cue is a word prefix: either a stem of one of these lengths, or the whole word plus a trailing space.
STEM_LENGTHS = (8, 7, 6, 5, 4, 3)
# Caps a cue's hits per example. A toxic example with this many hits also counts as covered.
MIN_HITS = 3
# A learned cue needs this fraction of its hits in toxic examples, and this log-likelihood ratio against chance.
MIN_PRECISION = 0.5
MIN_EVIDENCE = 10.0
# Examples at least this similar are deduplicated so that they count only once.
NEAR_DUPLICATE_CONFIG = NearDuplicateConfig(shingle_words=2, min_percent=80)

# Standard deviation of the prior on each pattern's log-weight.
PATTERN_SPREAD = 0.5
# Indicator matrix with one row per pattern combination and one column per pattern.
PATTERN_COMBINATIONS = (
    np.arange(2 ** len(PATTERN_WEIGHTS))[:, None] >> np.arange(len(PATTERN_WEIGHTS)) & 1
)

CLAUSE_END = r"[.!?;\n]+"
LETTER = r"[^\x00-/:-`{-\x7F“”]"
TOKEN = re.compile(
    rf"you (?:{'|'.join(RECEIVER_CONTEXTS)})(?!{LETTER})|{LETTER}+|[“”,]"
)
# A quotation opens before a word and closes after one, on the same line. Other quote marks (e.g. inches) are ignored.
QUOTATION_PATTERN = re.compile(rf'(?<!{LETTER})"(?=\S)([^"\n]+)(?<=\S)"(?!{LETTER})')
# Normalize typographic characters to ASCII before parsing clauses.
NORMALIZATION_RULES = (
    (r"n['’]t\b", " not"),
    (r"« | »|[“”„«»]", '"'),
    (r"[^\x00-\x7F\pL\pM\pN]", " "),
)


@dataclass(frozen=True)
class ToxicityModel:
    """Parameters for ``score = sigmoid(bias + slope * weight / (1 + background * bytes))``.

    Each match adds its cue's strength in ``insults`` times its weights in ``patterns`` to ``weight``.
    ``background`` is the baseline weight per byte of non-toxic texts, which keeps length alone from
    making a text toxic. The defaults work without training.
    """

    insults: Mapping[str, float] = field(default_factory=lambda: _seed_cues())
    bias: float = -4.0
    slope: float = 1.0
    background: float = 0.0
    patterns: Mapping[str, float] = field(default_factory=lambda: dict(PATTERN_WEIGHTS))


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = MAX_EXAMPLES,
    batch_cues: int = 2000,
) -> ToxicityModel:
    """Fit a model on a sample of at most ``max_examples`` documents labelled by ``(doc_id, label)`` rows.

    Near-duplicates with the same label count once. Every informative cue is considered; ``batch_cues``
    only limits how many are in memory at a time. Returns the default model unless both classes are present.
    """
    with CorpusWorkspace(docs.sparkSession, "toxicity") as workspace:
        examples = _deduplicate_examples(
            sample_labelled_examples(docs, labels, max_examples), workspace
        )
        examples, metrics = save_with_metrics(
            examples, workspace.store, toxic_share=avg("label")
        )
        if metrics["toxic_share"] in (None, 0.0, 1.0):
            return ToxicityModel()
        model = ToxicityModel(
            _learn_insults(examples, metrics["toxic_share"], batch_cues, workspace)
        )
        featurize = partial(
            _extract_features, insults=model.insults, grammar=build_abuse_grammar()
        )
        rows = sorted(
            row.example
            for row in map_slices(examples, featurize, "example binary").collect()
        )
        return _fit_weights(model, np.frombuffer(b"".join(rows)).reshape(len(rows), -1))


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add ``n_clauses`` (the number of matching clauses), their total ``clause_weight``, and a ``score`` in [0, 1]."""
    score_batch = partial(_score_batch, model=model, grammar=build_abuse_grammar())
    return add_columns(
        docs, score_batch, "n_clauses bigint, clause_weight double, score double"
    )


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.7
) -> DataFrame:
    """Return the documents that score below ``threshold``, with their columns unchanged."""
    return unpack_columns(
        score_toxicity(pack(docs), model).filter(col("score") < threshold)
    )


def _seed_cues() -> dict[str, float]:
    return {
        f"{word}{suffix} ": SEED_STRENGTH
        for word in SEED_INSULTS.split()
        for suffix in ("", "s")
    }


def _deduplicate_examples(examples: DataFrame, workspace: CorpusWorkspace) -> DataFrame:
    """Reduce distinct ``examples`` to one ``(doc_id, text, label)`` row per near-duplicate group and label."""
    examples = workspace.store(examples.withColumn("doc_id", xxhash64("text", "label")))
    groups = find_near_duplicate_groups(examples, NEAR_DUPLICATE_CONFIG).join(
        examples.select("doc_id", "label"), "doc_id"
    )
    representatives = groups.groupBy("component_id", "label").agg(
        F.min("doc_id").alias("doc_id")
    )
    return examples.join(
        broadcast_if_small(*workspace.store_counted(representatives.select("doc_id"))),
        "doc_id",
        "left_semi",
    )


def _learn_insults(
    examples: DataFrame, toxic_share: float, batch_cues: int, workspace: CorpusWorkspace
) -> dict[str, float]:
    """Map each seed and learned cue to its strength: how much it raises an example's log-odds of being toxic."""
    counts = map_slices(
        examples, _count_cues, "cue string, hits bigint, all_hits bigint"
    )
    counts = counts.groupBy("cue").agg(
        *(F.sum(name).alias(name) for name in counts.columns[1:])
    )
    insults = _seed_cues()
    is_seed = col("cue").isin(list(insults))
    llr = _log_likelihood_term(col("hits"), toxic_share) + _log_likelihood_term(
        expr("all_hits - hits"), 1 - toxic_share
    )
    is_informative = (
        col("hits") >= max(MIN_PRECISION, toxic_share) * col("all_hits")
    ) & (llr >= MIN_EVIDENCE)
    counts = workspace.store(counts.filter(is_seed | is_informative))
    ranked = counts.filter(is_informative).orderBy(
        llr.desc(), F.length("cue").desc(), "cue"
    )
    batches = itertools.batched(ranked.toLocalIterator(), batch_cues)

    def estimate_strength(row: Row) -> float:
        """Estimate a cue's strength, smoothed with one pseudo-count at its prior probability."""
        base_log_odds = math.log(toxic_share / (1 - toxic_share))
        prior = _sigmoid(base_log_odds + insults.get(row.cue, 0.0))
        return max(
            math.log((row.hits + prior) / (row.all_hits - row.hits + 1 - prior))
            - base_log_odds,
            0.0,
        )

    selected = [
        *counts.filter(is_seed).collect(),
        *_select_covering_cues(examples, batches),
    ]
    return insults | {row.cue: estimate_strength(row) for row in selected}


def _log_likelihood_term(hits: Column, class_prior: float) -> Column:
    """Return one class's log-likelihood ratio term, given an expected count of ``class_prior * all_hits``."""
    return hits * log(greatest(hits, lit(1)) / (class_prior * col("all_hits")))


def _select_covering_cues(
    examples: DataFrame, batches: Iterable[Sequence[Row]]
) -> list[Row]:
    """Greedily select cues that occur in toxic examples not yet covered by higher-ranked cues.

    Candidates must be sorted best first. This rejects benign words from a passage that many toxic texts share.
    """
    toxic = examples.filter("label = 1")
    coverage = np.zeros(toxic.count(), np.int64)
    selected = {}
    selected_prefixes = set()
    for candidates in batches:
        count_hits = partial(
            _count_hits_per_cue, wanted=[row.cue for row in candidates]
        )
        # Collects one byte per toxic example and candidate. Sort to keep the examples aligned across batches.
        rows = sorted(
            map_slices(toxic, count_hits, "doc_id bigint, hits binary").collect()
        )
        hits = np.frombuffer(b"".join(row.hits for row in rows), np.uint8).reshape(
            len(rows), len(candidates)
        )
        for row, cue_hits in zip(candidates, hits.T, strict=True):
            prefixes = set(itertools.accumulate(row.cue))
            overlaps = row.cue in selected_prefixes or any(
                prefix in selected for prefix in prefixes
            )
            if not overlaps and np.count_nonzero(cue_hits[coverage < MIN_HITS]) > 1:
                selected[row.cue] = row
                selected_prefixes |= prefixes
                coverage += cue_hits
    return list(selected.values())


def _fit_weights(model: ToxicityModel, examples: np.ndarray) -> ToxicityModel:
    """Fit the bias, slope and pattern log-weights using Gauss-Newton with Gaussian priors.

    Each row of ``examples`` holds a label, a byte length, and the match strengths per pattern combination.
    A pattern that occurs in no example keeps its prior weight.
    """
    labels, sizes, strengths = examples[:, 0], examples[:, 1], examples[:, 2:]
    fitted = prior = np.array([model.bias, model.slope, *_log_weights(model)])
    precision = np.array([1, 1, *[PATTERN_SPREAD**-2] * len(PATTERN_WEIGHTS)])
    background = float(
        strengths
        @ np.exp(PATTERN_COMBINATIONS @ prior[2:])
        @ (1 - labels)
        / max(sizes @ (1 - labels), 1)
    )
    strengths = strengths / (1 + background * sizes)[:, None]

    def compute_logits(params: np.ndarray) -> np.ndarray:
        return params[0] + params[1] * (
            strengths @ np.exp(PATTERN_COMBINATIONS @ params[2:])
        )

    def compute_loss(params: np.ndarray) -> float:
        return (
            np.logaddexp(0, (1 - 2 * labels) * compute_logits(params)).sum()
            + precision @ (params - prior) ** 2 / 2
        )

    while True:
        weighted = strengths * np.exp(PATTERN_COMBINATIONS @ fitted[2:])
        probs = _sigmoid(compute_logits(fitted))
        jacobian = np.column_stack(
            [
                np.ones_like(labels),
                weighted.sum(axis=1),
                fitted[1] * weighted @ PATTERN_COMBINATIONS,
            ]
        )
        gradient = jacobian.T @ (probs - labels) + precision * (fitted - prior)
        step = np.linalg.solve(
            jacobian.T * (probs * (1 - probs)) @ jacobian + np.diag(precision), gradient
        )
        best = min(
            (fitted - step / 2**halvings for halvings in range(20)), key=compute_loss
        )
        if not compute_loss(fitted) - compute_loss(best) >= 1e-9:
            patterns = dict(
                zip(PATTERN_WEIGHTS, np.exp(fitted[2:]).tolist(), strict=True)
            )
            return ToxicityModel(
                model.insults, float(fitted[0]), float(fitted[1]), background, patterns
            )
        fitted = best


def _log_weights(model: ToxicityModel) -> np.ndarray:
    return np.log([model.patterns[name] for name in PATTERN_WEIGHTS])


def _sigmoid(values: np.ndarray | float) -> np.ndarray | float:
    return np.exp(-np.logaddexp(0, -values))


def _lowercase(texts: pa.Array) -> pa.Array:
    return pc.utf8_lower(texts.fill_null(""))


def _normalize_text(texts: pa.Array) -> pa.Array:
    for pattern, replacement in NORMALIZATION_RULES:
        texts = pc.replace_substring_regex(texts, pattern, replacement)
    return texts


def _extract_cue_occurrences(
    texts: pa.Array,
) -> tuple[pa.Array, np.ndarray, np.ndarray, np.ndarray]:
    """Return the distinct cues, plus parallel arrays of row index, cue id and capped hits per (text, cue) pair."""
    words = split_words(_normalize_text(_lowercase(texts)), LETTERS_AND_DIGITS)
    whole_words = pc.binary_join_element_wise(
        words.vocabulary.cast(pa.string()), "", " "
    )
    forms = [
        whole_words,
        *(pc.utf8_slice_codeunits(whole_words, 0, length) for length in STEM_LENGTHS),
    ]
    cues = pa.concat_arrays(forms).dictionary_encode()
    cue_ids = cues.indices.to_numpy().reshape(len(forms), len(whole_words))[
        :, words.ids
    ]
    is_distinct_form = np.vstack(
        [np.ones(len(words.ids), bool), cue_ids[1:] != cue_ids[0]]
    )
    packed_keys, hits = np.unique(
        (parent_indices(words.bounds) << 32 | cue_ids)[is_distinct_form],
        return_counts=True,
    )
    return (
        cues.dictionary,
        packed_keys >> 32,
        packed_keys.astype(np.int32),
        np.minimum(hits, MIN_HITS),
    )


def _count_cues(batch: pa.RecordBatch) -> OutputColumns:
    """Count each cue's hits in toxic examples and in all examples."""
    cues, rows, cue_ids, hits = _extract_cue_occurrences(batch["text"])
    is_toxic = batch["label"].to_numpy()[rows]
    return cues, *(
        np.bincount(cue_ids, weights, len(cues)).astype(np.int64)
        for weights in (is_toxic * hits, hits)
    )


def _count_hits_per_cue(batch: pa.RecordBatch, wanted: list[str]) -> OutputColumns:
    cues, rows, cue_ids, hits = _extract_cue_occurrences(batch["text"])
    columns = (
        pc.index_in(cues, pa.array(wanted, pa.string()))
        .fill_null(len(wanted))
        .to_numpy()
    )
    hit_matrix = np.zeros((len(batch), len(wanted) + 1), np.uint8)
    hit_matrix[rows, columns[cue_ids]] = hits
    return batch["doc_id"], [row.tobytes() for row in hit_matrix[:, :-1]]


def _match(
    texts: pa.Array, insults: Mapping[str, float], grammar: Grammar
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's matching clause count and total match strength per pattern combination.

    Only clauses with an insult or a violent verb can match, so the rest are filtered out before running the grammar.
    """
    verbs = (
        word for word, symbol in CLASS_BY_WORD.items() if symbol in (LETHAL, ROUGH)
    )
    trigger_pattern = "|".join(re.escape(cue.strip()) for cue in (*insults, *verbs))
    texts = _lowercase(texts)
    candidate_rows = np.flatnonzero(pc.match_substring_regex(texts, trigger_pattern))
    marked_texts = pa.array(
        map(_mark_quotations, _normalize_text(texts.take(candidate_rows)).to_pylist()),
        texts.type,
    )
    clause_lists = pc.split_pattern_regex(marked_texts, CLAUSE_END)
    has_trigger = pc.match_substring_regex(clause_lists.flatten(), trigger_pattern)
    rows = candidate_rows[
        pc.list_parent_indices(clause_lists).filter(has_trigger).to_numpy()
    ]
    clauses = [
        TOKEN.findall(clause)
        for clause in clause_lists.flatten().filter(has_trigger).to_pylist()
    ]

    classified_tokens = {
        token: _read(token, insults) for token in set().union(*clauses)
    }
    counts = np.zeros(len(texts), np.int64)
    strengths = np.zeros((len(texts), len(PATTERN_COMBINATIONS)))
    for row, clause in zip(rows.tolist(), clauses, strict=True):
        matches = grammar.matches(map(classified_tokens.get, clause))
        counts[row] += bool(matches)
        for patterns, strength in matches:
            strengths[row, patterns] += strength
    return counts, strengths


def _mark_quotations(text: str) -> str:
    """Wrap each quotation in curly quotes, reopening it in every clause that it continues into."""
    if '"' not in text:
        return text
    return QUOTATION_PATTERN.sub(
        lambda match: "“" + re.sub(CLAUSE_END, r"\g<0>“", match[1]) + "”", text
    )


def _extract_features(
    batch: pa.RecordBatch, insults: Mapping[str, float], grammar: Grammar
) -> OutputColumns:
    _, strengths = _match(batch["text"], insults, grammar)
    return [
        [
            row.tobytes()
            for row in np.column_stack(
                [batch["label"], pc.binary_length(batch["text"]), strengths]
            )
        ]
    ]


def _score_batch(
    batch: pa.RecordBatch, model: ToxicityModel, grammar: Grammar
) -> OutputColumns:
    counts, strengths = _match(batch["text"], model.insults, grammar)
    totals = (strengths * np.exp(PATTERN_COMBINATIONS @ _log_weights(model))).sum(
        axis=1
    )
    normalized_totals = totals / (
        1 + model.background * pc.binary_length(batch["text"]).fill_null(0).to_numpy()
    )
    return counts, totals, _sigmoid(model.bias + model.slope * normalized_totals)


def _read(token: str, insults: Mapping[str, float]) -> tuple[str, float]:
    """Return a token's word class and strength."""
    for cue in (f"{token} ", *(token[:length] for length in STEM_LENGTHS)):
        if cue in insults:
            return INSULT, insults[cue]
    return CLASS_BY_WORD.get(token, WORD), 1.0
