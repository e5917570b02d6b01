"""Score the severity of abusive language with cumulative-link ordinal regression (McCullagh, 1980).

A text's score is the sum of the weights of its distinct words. All grades share those weights and
differ in ordered thresholds: P(grade > j) = sigmoid(score - threshold j). Weights are sparse and
non-negative, so length does not make a clean text toxic and padding cannot lower a score.

Abusive words tend to co-occur, so each gets too little weight to flag a text on its own. Trigger
words, which rarely occur in clean texts, therefore share an extra feature: whether any is present.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    avg,
    broadcast,
    coalesce,
    col,
    count,
    desc,
    exists,
    exp,
    explode_outer,
    expr,
    lit,
    ln,
    regexp_extract_all,
    sort_array,
    str_to_map,
    struct,
    when,
)

from gaugeway.functions.binding import let
from gaugeway.llm.columns import bounded_sample, with_struct_fields
from gaugeway.llm.optimize import minimize
from gaugeway.session import materialize

_WORD = r"[\p{L}\p{M}\p{N}]+"
# Minimum G-test statistic for a word's association with the labels (p of about 0.01).
_MIN_TEST_STATISTIC = 6.6
_MIN_ODDS_RATIO = 2
_MIN_WEIGHT = 0.05
_TRIGGER_PRECISION = 0.95
# Name of the shared trigger feature, chosen so that it cannot collide with a word.
_ANY_TRIGGER = "*"


@dataclass(frozen=True)
class SeverityModel:
    """Word ``weights``, the ``grades`` in ascending order, and the ``thresholds`` between them.

    ``triggers`` is a subset of the weighted words. ``onset`` is added to the score of a text that
    contains any of them.
    """

    weights: dict[str, float]
    grades: list[int]
    thresholds: list[float]
    triggers: tuple[str, ...] = ()
    onset: float = 0.0


@dataclass(frozen=True)
class _Examples:
    """Distinct labelled word sets in COO format: example ``rows[i]`` has word ``columns[i]``."""

    vocabulary: list[str]
    rows: np.ndarray
    columns: np.ndarray
    grades: np.ndarray
    repeats: np.ndarray


def fit_severity(
    docs: DataFrame,
    labels: DataFrame,
    grade: str = "grade",
    toxic_grades: int | None = None,
    max_examples: int = 50_000,
    max_words: int = 16_384,
    penalty: float = 0.3,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> SeverityModel:
    """Fit a model on ``labels``, which map ids to an integer ``grade``: 0 if clean, else severity.

    Training uses a uniform sample of at most ``max_examples`` labels, with their full texts, and
    the ``max_words`` words most strongly associated with toxicity. ``penalty`` is the L1 penalty.

    For binary labels, ``toxic_grades`` splits the toxic examples into that many grades of about
    equal size, by the number of distinct abusive words that a binary fit finds in them.

    Labels with a null or unknown id or a null grade are ignored. If an id has several labels, the
    highest is used. With fewer than two grades, the model always predicts the observed grade, or 0.
    """
    texts = docs.select(col(id_column).alias("id"), col(text_column).alias("text"))
    valid_labels = (
        labels.select(col(id_column).alias("id"), col(grade).cast("int").alias("grade"))
        .dropna()
        .groupBy("id")
        .agg(F.max("grade").alias("grade"))
        .join(texts, "id", "left_semi")
    )
    sample = materialize(bounded_sample(valid_labels, max_examples, "id"))
    class_sizes = dict(sample.groupBy("grade").count().collect())
    if len(class_sizes) < 2:
        return SeverityModel({}, list(class_sizes) or [0], [])

    words = array_distinct(_extract_words(col("text"))).alias("words")
    labelled = texts.join(broadcast(sample), "id").select("grade", words)
    examples = _collect_examples(
        labelled, _select_vocabulary(labelled, class_sizes, max_words)
    )
    examples = _restrict_vocabulary(examples, list(_fit(examples, penalty).weights))
    if toxic_grades:
        examples = _split_grades(examples, toxic_grades)
    return _fit_with_triggers(examples, penalty)


def score_toxicity(
    docs: DataFrame, model: SeverityModel, text_column: str = "text"
) -> DataFrame:
    """Add the expected ``severity``, the median ``grade``, ``p_toxic`` and ``toxic``.

    ``p_toxic`` is the probability of a grade above 0, and ``toxic`` is true when it exceeds 0.5.
    A null or empty text scores the same as one with no abusive words. Texts are never truncated,
    and each row is scored independently, in the JVM and without a shuffle.
    """
    return with_struct_fields(docs, _predict_severity(col(text_column), model))


def drop_toxic(
    docs: DataFrame,
    model: SeverityModel,
    max_probability: float = 0.5,
    text_column: str = "text",
) -> DataFrame:
    """Keep the rows whose ``p_toxic`` is at most ``max_probability``, without adding columns."""
    return docs.filter(
        _predict_severity(col(text_column), model).p_toxic <= max_probability
    )


def _extract_words(text: Column) -> Column:
    return regexp_extract_all(F.lower(coalesce(text, lit(""))), lit(_WORD), 0)


def _predict_severity(text: Column, model: SeverityModel) -> Column:
    serialized_weights = ",".join(
        f"{word}:{weight!r}" for word, weight in model.weights.items()
    )
    weights = str_to_map(lit(serialized_weights)).cast("map<string,double>")
    matched_words = F.filter(
        _extract_words(text), lambda word: word.isin(*model.weights)
    )

    def compute_score(words: Column) -> Column:
        has_trigger = exists(words, lambda word: word.isin(*model.triggers))
        trigger_score = when(has_trigger, model.onset).otherwise(0.0)
        return aggregate(
            words, trigger_score, lambda score, word: score + weights[word]
        )

    def predict(score: Column) -> Column:
        lowest = model.grades[0]
        severity = lit(float(lowest))
        grade = lit(lowest)
        p_toxic = lit(float(lowest > 0))
        for threshold, lower, upper in zip(
            model.thresholds, model.grades, model.grades[1:]
        ):
            p_exceeds = 1 / (1 + exp(threshold - score))
            severity += (upper - lower) * p_exceeds
            grade = when(score > threshold, upper).otherwise(grade)
            if lower <= 0 < upper:
                p_toxic = p_exceeds
        return struct(
            severity.alias("severity"),
            grade.alias("grade"),
            p_toxic.alias("p_toxic"),
            (p_toxic > 0.5).alias("toxic"),
        )

    return let(let(sort_array(array_distinct(matched_words)), compute_score), predict)


def _select_vocabulary(
    df: DataFrame, class_sizes: dict[int, int], max_words: int
) -> list[str]:
    """Select the words significantly associated with grades above the lowest, using a G-test."""
    base_rate = 1 - class_sizes[min(class_sizes)] / sum(class_sizes.values())
    word_stats = (
        df.select("grade", explode_outer("words").alias("word"))
        .groupBy("word")
        .agg(
            count("word").alias("n"),
            avg(expr(f"int(grade > {min(class_sizes)})")).alias("rate"),
        )
    )
    rate = col("rate")
    kl_divergence = rate * ln(rate / base_rate) + coalesce(
        (1 - rate) * ln((1 - rate) / (1 - base_rate)), lit(0.0)
    )
    top_words = (
        word_stats.withColumn("evidence", 2 * col("n") * kl_divergence)
        .filter(rate * (1 - base_rate) >= _MIN_ODDS_RATIO * base_rate * (1 - rate))
        .filter(col("evidence") >= _MIN_TEST_STATISTIC)
        .orderBy(desc("evidence"), "word")
        .limit(max_words)
    )
    return sorted(row.word for row in top_words.collect())


def _collect_examples(df: DataFrame, vocabulary: list[str]) -> _Examples:
    # Words are letters and digits only, so they need no escaping.
    in_list = "', '".join(vocabulary)
    words_sql = f"nullif(array_join(sort_array(filter(words, w -> w IN ('{in_list}'))), ' '), '')"
    table = (
        df.selectExpr("grade", f"{words_sql} AS words")
        .groupBy("grade", "words")
        .count()
    )
    table = table.toArrow().sort_by([("grade", "ascending"), ("words", "ascending")])
    words = pc.split_pattern(table["words"].combine_chunks(), " ")
    return _Examples(
        vocabulary,
        rows=pc.list_parent_indices(words).to_numpy(),
        columns=pc.index_in(
            words.flatten(), pa.array(vocabulary, pa.string())
        ).to_numpy(),
        grades=table["grade"].to_numpy(),
        repeats=table["count"].to_numpy(),
    )


def _restrict_vocabulary(examples: _Examples, words: list[str]) -> _Examples:
    vocab_mask = np.isin(examples.vocabulary, words)
    entry_mask = vocab_mask[examples.columns]
    columns = (np.cumsum(vocab_mask) - 1)[examples.columns[entry_mask]]
    return replace(
        examples, vocabulary=words, rows=examples.rows[entry_mask], columns=columns
    )


def _split_grades(examples: _Examples, toxic_grades: int) -> _Examples:
    n_words = np.bincount(examples.rows, minlength=len(examples.grades))
    is_toxic = examples.grades > 0
    quantiles = np.arange(1, toxic_grades) / toxic_grades
    bin_edges = np.quantile(
        np.repeat(n_words[is_toxic], examples.repeats[is_toxic]), quantiles
    )
    return replace(
        examples, grades=np.where(is_toxic, 1 + np.searchsorted(bin_edges, n_words), 0)
    )


def _fit_with_triggers(examples: _Examples, penalty: float) -> SeverityModel:
    words = examples.vocabulary
    rows = examples.rows
    columns = examples.columns
    doc_freq = np.bincount(columns, examples.repeats[rows], len(words))
    toxic_freq = np.bincount(
        columns, (examples.repeats * (examples.grades > 0))[rows], len(words)
    )
    is_trigger = toxic_freq >= _TRIGGER_PRECISION * doc_freq
    trigger_rows = np.unique(rows[is_trigger[columns]])
    augmented = replace(
        examples,
        vocabulary=[*words, _ANY_TRIGGER],
        rows=np.append(rows, trigger_rows),
        columns=np.append(columns, np.full(len(trigger_rows), len(words))),
    )
    model = _fit(augmented, penalty)
    triggers = tuple(word for word, selected in zip(words, is_trigger) if selected)
    weights = dict.fromkeys(triggers, 0.0) | model.weights
    return replace(
        model, onset=weights.pop(_ANY_TRIGGER, 0.0), weights=weights, triggers=triggers
    )


def _fit(examples: _Examples, penalty: float) -> SeverityModel:
    """Maximize the penalized likelihood.

    The parameters are the square roots of the weights and the logs of the gaps between thresholds.
    This keeps the weights non-negative and the thresholds ordered, and makes the penalty smooth.
    """
    grades, levels = np.unique(examples.grades, return_inverse=True)
    n_words = len(examples.vocabulary)
    n_grades = len(grades)
    counts = examples.repeats

    def unpack(params: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        gaps = np.exp(np.clip(params[n_words + 1 :], -30, 30))
        return params[:n_words] ** 2, np.cumsum([params[n_words], *gaps])

    def objective(params: np.ndarray) -> tuple[float, np.ndarray]:
        weights, thresholds = unpack(params)
        scores = np.bincount(examples.rows, weights[examples.columns], len(levels))
        cutpoints = np.array([-np.inf, *thresholds, np.inf])
        lower = cutpoints[levels] - scores
        upper = cutpoints[levels + 1] - scores
        # Split sigmoid(upper) - sigmoid(lower) into three factors with numerically stable logs.
        upper_nll = np.logaddexp(0, -upper)
        lower_nll = np.logaddexp(0, lower)
        gap_factor = -np.expm1(-np.diff(cutpoints))[levels]
        loss = (
            counts @ (upper_nll + lower_nll - np.log(gap_factor))
            + penalty * weights.sum()
        )

        d_upper = counts * (np.exp(-upper_nll) - 1 / gap_factor)
        d_lower = counts * (1 / gap_factor - np.exp(-lower_nll))
        d_weights = np.bincount(
            examples.columns, -(d_upper + d_lower)[examples.rows], n_words
        )
        d_thresholds = (
            np.bincount(levels, d_upper)[:-1] + np.bincount(levels, d_lower)[1:]
        )
        d_log_gaps = np.cumsum(d_thresholds[::-1])[::-1] * np.append(
            1, np.diff(thresholds)
        )
        return loss, np.append(2 * params[:n_words] * (d_weights + penalty), d_log_gaps)

    initial_params = np.append(np.full(n_words, 0.3), np.ones(n_grades - 1))
    weights, thresholds = unpack(minimize(objective, initial_params))
    word_weights = {
        w: float(x) for w, x in zip(examples.vocabulary, weights) if x >= _MIN_WEIGHT
    }
    return SeverityModel(word_weights, grades.tolist(), thresholds.tolist())
