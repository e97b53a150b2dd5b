"""Quality rules for documents, learned as a decision list.

Sequential covering learns one rule at a time: a conjunction of thresholds on
text statistics is grown condition by condition on one part of the labelled
documents and pruned on the other; the documents it covers are set aside and
the next rule is learned on the rest.  The rules stay readable and become one
ordered Spark CASE expression: the first rule that holds rejects a document,
and a document that none covers is kept.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from solvestats.llm import arrays
from solvestats.llm.names import unused_names
from solvestats.session import cut_lineage

# Labelled documents from which rules are learned, chosen by hash.
FIT_ROWS = 20_000
MAX_RULES, MAX_CONDITIONS = 12, 4
# A rule must reject this share of low-quality documents among those it covers.
LEAST_PRECISION = 0.98

_COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
           "n_upper", "n_punctuation", "n_digits", "n_lone_marks", "n_lines"]
_SYMBOLS, _UPPER = np.isin(np.arange(256), list(b"#*$%&|<>")), np.isin(np.arange(256), list(range(65, 91)))
_DIGITS, _MARKS = np.isin(np.arange(256), list(range(48, 58))), np.isin(np.arange(256), list(b"!?.,;:"))


def _per_text(flags: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    total = np.concatenate([[0], np.cumsum(flags, dtype=np.int64)])
    return total[offsets[1:]] - total[offsets[:-1]]


def _text_counts(data: np.ndarray, offsets: np.ndarray) -> list[np.ndarray]:
    starts, ends, bounds = arrays.word_spans(data, offsets)
    n_words, words = np.diff(bounds), arrays.word_tokens(data, starts, ends)
    letters = (data & 0xC0) != 0x80
    chars = np.concatenate([[0], np.cumsum(letters, dtype=np.int64)])
    word_chars = np.concatenate([[0], np.cumsum(chars[ends] - chars[starts])])

    text_of_word = np.repeat(np.arange(len(n_words)), n_words)
    repeated = np.zeros(len(words), bool)
    if len(words) > 2:
        windows = arrays.Rolling(words).every(3)
        inside = text_of_word[2:] == text_of_word[:-2]
        # Windows of different texts must not meet.
        keys = arrays.mix(windows ^ arrays.mix(text_of_word[:-2].astype(np.uint64)))[inside]
        _, which, times = np.unique(keys, return_inverse=True, return_counts=True)
        at = np.flatnonzero(inside)[times[which] > 1]
        for step in range(3):
            repeated[at + step] = True

    # Lines end at \n or with the text; those with a word are compared.
    newline = np.flatnonzero(data == 10)
    filled = offsets[1:][offsets[1:] > offsets[:-1]]
    stops = np.unique(np.concatenate([newline, filled]))
    begins = np.concatenate([[0], stops[:-1] + (data[np.minimum(stops[:-1], len(data) - 1)] == 10)])[:len(stops)]
    text_of_line = np.searchsorted(offsets, begins, side="right") - 1
    with_word = np.searchsorted(starts, stops) > np.searchsorted(starts, begins)
    begins, stops, text_of_line = begins[with_word], stops[with_word], text_of_line[with_word]
    lines = arrays.Rolling(arrays.byte_tokens(data)).at(begins, stops - begins)
    keys = arrays.mix(lines ^ arrays.mix(text_of_line.astype(np.uint64)))
    _, first = np.unique(keys, return_index=True)
    again = np.ones(len(keys), bool)
    again[first] = False

    n = len(n_words)
    lone = (ends - starts == 1) & (_SYMBOLS[data[starts]] if len(starts) else np.zeros(0, bool))
    return [n_words, word_chars[bounds[1:]] - word_chars[bounds[:-1]], _per_text(_SYMBOLS[data], offsets),
            np.bincount(text_of_line[again], minlength=n), np.bincount(text_of_word[repeated], minlength=n),
            _per_text(_UPPER[data], offsets), _per_text(_MARKS[data], offsets), _per_text(_DIGITS[data], offsets),
            np.bincount(text_of_word[lone], minlength=n), np.bincount(text_of_line, minlength=n)]


def text_statistics(docs: DataFrame) -> DataFrame:
    """``docs`` without ``text`` and with counts over each whole text.

    Words are runs of characters other than space and 0x09-0x0D.  Among the
    counts are ``word_chars`` (code points in words), ``n_symbols`` (any of
    ``#*$%&|<>``), ``n_dup_lines`` (lines with a word that equal an earlier
    line) and ``n_repeat_words`` (words in three-word windows found twice or
    more).  A null text counts as empty.
    """
    others = [f for f in docs.schema.fields if f.name != "text"]

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts = [_text_counts(data, offsets) for _, data, offsets in arrays.blocks(batch["text"])]
            columns = [np.concatenate(x) for x in zip(*parts)] if parts else [np.empty(0)] * len(_COUNTS)
            yield pa.RecordBatch.from_arrays(
                [*(batch[f.name] for f in others), *(pa.array(c.astype(np.int64)) for c in columns)],
                names=[*(f.name for f in others), *_COUNTS])

    schema = ", ".join([*(f"`{f.name}` {f.dataType.simpleString()}" for f in others), *(f"{c} long" for c in _COUNTS)])
    return docs.select(*[f"`{f.name}`" for f in others], "text").mapInArrow(count, schema)


def features() -> dict[str, Column]:
    """Statistics the rules may test, independent of a text's length."""
    words, lines = F.greatest("n_words", F.lit(1)), F.greatest("n_lines", F.lit(1))
    return {
        "word_length": F.col("word_chars") / words,
        "symbols_per_word": F.col("n_symbols") / words,
        "repeated_lines": F.col("n_dup_lines") / lines,
        "repeated_words": F.col("n_repeat_words") / words,
        "upper_per_word": F.col("n_upper") / words,
        "marks_per_word": F.col("n_punctuation") / words,
        "digits_per_word": F.col("n_digits") / words,
        "lone_marks": F.col("n_lone_marks") / words,
    }


@dataclass(frozen=True)
class Condition:
    feature: str
    above: bool
    threshold: float

    def holds(self, values: dict[str, np.ndarray]) -> np.ndarray:
        own = values[self.feature]
        return own > self.threshold if self.above else own <= self.threshold

    def column(self, values: dict[str, Column]) -> Column:
        own = values[self.feature]
        return own > self.threshold if self.above else own <= self.threshold

    def __str__(self) -> str:
        return f"{self.feature} {'>' if self.above else '<='} {self.threshold:.4g}"


Rule = tuple[Condition, ...]


def _covers(rule: Sequence[Condition], values: dict[str, np.ndarray], n: int) -> np.ndarray:
    held = np.ones(n, bool)
    for condition in rule:
        held &= condition.holds(values)
    return held


def _worth(low: np.ndarray, held: np.ndarray) -> float:
    """Precision with Laplace's correction, so that small rules count less."""
    return (low[held].sum() + 1) / (held.sum() + 2)


def _grow(values: dict[str, np.ndarray], low: np.ndarray) -> Rule:
    """Add the condition with the largest gain in information until the rule
    covers low-quality documents only."""
    rule: Rule = ()
    held = np.ones(len(low), bool)
    while len(rule) < MAX_CONDITIONS and (low[held] == 0).any():
        base, best = np.log2(max(low[held].mean(), 1e-9)), (0.0, None)
        for name, column in values.items():
            for threshold in np.unique(np.quantile(column[held], np.linspace(0.005, 0.995, 100))):
                for above in (True, False):
                    new = held & (column > threshold if above else column <= threshold)
                    hits = low[new].sum()
                    if hits and new.sum() < held.sum():
                        gain = hits * (np.log2(hits / new.sum()) - base)
                        if gain > best[0] + 1e-9:
                            # Halfway between the documents it parts.
                            middle = (column[held & (column <= threshold)].max()
                                      + column[held & (column > threshold)].min()) / 2
                            best = (gain, Condition(name, above, float(middle)))
        if best[1] is None:
            break
        rule += (best[1],)
        held &= best[1].holds(values)
    return rule


def _prune(rule: Rule, values: dict[str, np.ndarray], low: np.ndarray) -> Rule:
    """Drop last conditions as long as the rule is worth no less on documents
    it was not grown on."""
    cuts = [(_worth(low, _covers(rule[:k], values, len(low))), -k) for k in range(1, len(rule) + 1)]
    return rule[:-max(cuts)[1]]


def learn_rules(values: dict[str, np.ndarray], low: np.ndarray, seed: int = 7) -> list[Rule]:
    """Ordered rules that reject low-quality documents (``low`` is 1)."""
    low = np.asarray(low, np.int64)
    left, rules = np.ones(len(low), bool), []
    grown_on = np.random.default_rng(seed).random(len(low)) < 2 / 3
    while len(rules) < MAX_RULES:
        grow, prune = left & grown_on, left & ~grown_on
        if not low[grow].any() or not low[prune].any():
            break
        part = {k: v[grow] for k, v in values.items()}
        rest = {k: v[prune] for k, v in values.items()}
        rule = _grow(part, low[grow])
        if not rule:
            break
        rule = _prune(rule, rest, low[prune])
        held = _covers(rule, rest, int(prune.sum()))
        if held.sum() < 3 or low[prune][held].mean() < LEAST_PRECISION:
            break
        rules.append(rule)
        left &= ~_covers(rule, values, len(low))
    return rules


def verdict(rules: Sequence[Rule]) -> Column:
    """One CASE expression: number of the first rule that holds, else null."""
    columns, chosen = features(), None
    for number, rule in enumerate(rules, 1):
        held = F.lit(True)
        for condition in rule:
            held &= condition.column(columns)
        chosen = F.when(held, number) if chosen is None else chosen.when(held, number)
    return F.lit(None).cast("int") if chosen is None else chosen


def fit(statistics: DataFrame, labels: DataFrame, rows: int = FIT_ROWS) -> list[Rule]:
    """Learn rules from documents with a label (``doc_id``, ``quality`` 0 or 1).

    Uses at most ``rows`` labelled documents, chosen by a hash of the doc_id.
    Documents too short to be kept in any case are left out.
    """
    names = list(features())
    labelled = (
        statistics.filter(~base_failed()).join(labels.select("doc_id", "quality").filter("quality IS NOT NULL"), "doc_id")
        .orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows)
        .select((1 - F.col("quality")).cast("long").alias("low"), *[c.alias(n) for n, c in features().items()])
        .toArrow()
    )
    return learn_rules({n: labelled[n].to_numpy() for n in names}, labelled["low"].to_numpy())


def base_failed() -> Column:
    """Fewer than 50 words, or over half of the words in repeated windows."""
    return (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))


def judge(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Statistics and verdict per row of ``docs``.

    Adds ``base_failed``, ``rule`` (the first learned rule that holds, null if
    none) and ``kept`` to ``text_statistics``.  Without usable labels no rule
    is learned and the base rules alone decide.
    """
    statistics = cut_lineage(text_statistics(docs), "text_statistics")
    rules = fit(statistics, labels)
    judged = statistics.withColumns({"base_failed": base_failed(), "rule": verdict(rules)})
    return judged.withColumn("kept", ~F.col("base_failed") & F.col("rule").isNull())


def without_rejected(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The rows of ``docs`` that ``judge`` keeps."""
    doc, version = unused_names(docs, 2)
    # Verdicts hold for a text, so repeated doc_ids keep their own.
    keyed = docs.select("doc_id", F.xxhash64("text").alias("version"), "text")
    kept = judge(keyed, labels).filter("kept").select(F.col("doc_id").alias(doc), F.col("version").alias(version)).distinct()
    same = F.col("doc_id").eqNullSafe(F.col(doc)) & (F.xxhash64("text") == F.col(version))
    return docs.join(kept, same, "left_semi")
