"""A positive-unlabelled (PU) quality classifier trained only on trusted and unlabelled text.

Training minimises the non-negative unbiased risk of Kiryo et al. (2017). The required class prior, the fraction of
high-quality text in the corpus, comes from the best-bin estimator of Garg et al. (2021).

Each text is binned into one cell of a fixed feature grid, and the risk depends only on the trusted and unlabelled
counts per cell. Training therefore uses every row without sampling, and collects at most one row per cell (300,000)
to the driver regardless of corpus size.
"""

import math
import string
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from voltrail.llm.arrays import lengths_to_offsets
from voltrail.llm.frames import temp_column_name
from voltrail.llm.text import PUNCTUATION, Texts, Tokens, map_texts
from voltrail.llm.text_statistics import compute_text_statistics

# Bin edges used to discretise each text feature.
BIN_EDGES = {
    "words": [10, 50, 500],
    "word_length": [3.5, 4.5, 6.5, 9.0],
    "symbol_share": [0.003, 0.02, 0.06, 0.2],
    "punctuation_share": [0.005, 0.06, 0.12, 0.25],
    "capital_share": [0.05, 0.15, 0.3, 0.5],
    "repeated_word_share": [0.3, 0.6, 0.8, 0.95],
    "repeated_window_share": [0.05, 0.2, 0.4, 0.6, 0.85],
    "repeated_line_share": [0.05, 0.25, 0.45],
}
GRID_SHAPE = tuple(len(edges) + 1 for edges in BIN_EDGES.values())


@dataclass(frozen=True)
class TrainingConfig:
    """Training hyperparameters. Set `prior` to skip estimation when the fraction of high-quality text is known."""

    steps: int = 1500
    learning_rate: float = 0.1
    weight_decay: float = 1e-4
    prior: float | None = None


@dataclass(frozen=True)
class QualityModel:
    """A logistic model with one weight per feature bin, and the class prior used to fit it."""

    prior: float
    bias: float
    weights: tuple[tuple[float, ...], ...]

    def score(self, cell: Column) -> Column:
        """Return the quality score, between 0 and 1, for texts in a grid cell."""
        margin = F.lit(self.bias)
        for axis, weights in enumerate(self.weights):
            bin_index = (
                F.floor(cell / math.prod(GRID_SHAPE[axis + 1 :])) % GRID_SHAPE[axis]
            )
            margin += F.lit(list(weights))[bin_index.cast("int")]
        return 1 / (1 + F.exp(-margin))


def fit_classifier(
    unlabelled_df: DataFrame,
    trusted_df: DataFrame,
    config: TrainingConfig = TrainingConfig(),
) -> QualityModel:
    """Fit the classifier on the `text` of a full unlabelled corpus and of trusted high-quality examples.

    Duplicate rows are counted separately. If either DataFrame is empty, training is skipped and every score is 0.5.
    """
    counts_df = (
        trusted_df.select(
            grid_cell("text").alias("cell"), F.lit(True).alias("is_trusted")
        )
        .union(unlabelled_df.select(grid_cell("text"), F.lit(False)))
        .groupBy("cell")
        .agg(
            F.count_if("is_trusted").alias("trusted"),
            F.count_if(~F.col("is_trusted")).alias("unlabelled"),
        )
    )
    return fit_from_counts(
        *(column.to_numpy() for column in counts_df.toArrow().sort_by("cell").columns),
        config
    )


def classify(docs_df: DataFrame, model: QualityModel) -> DataFrame:
    """Add `score` and `predicted`, which is 1 when the score is at least 0.5. Both depend only on the full `text`.

    Null or empty text has all-zero features and is scored normally.
    """
    cell_col = temp_column_name()
    scored_df = (
        docs_df.withColumn(cell_col, grid_cell("text"))
        .withColumn("score", model.score(F.col(cell_col)))
        .drop(cell_col)
    )
    return scored_df.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def grid_cell(text: Column | str) -> Column:
    """Return the flat index of a text's cell in the feature grid."""

    def assign_cells(texts: Texts) -> pa.Array:
        features = _extract_features(texts)
        bin_indices = [
            np.digitize(features[name], edges) for name, edges in BIN_EDGES.items()
        ]
        return pa.array(np.ravel_multi_index(bin_indices, GRID_SHAPE))

    return map_texts(text, assign_cells, "long")


def fit_from_counts(
    cells: np.ndarray,
    trusted: np.ndarray,
    unlabelled: np.ndarray,
    config: TrainingConfig,
) -> QualityModel:
    """Fit the model to per-cell counts of trusted and unlabelled texts."""
    offsets = lengths_to_offsets(GRID_SHAPE)
    # Indices of each cell's active weights: one per feature, followed by the bias.
    weight_indices = (
        np.column_stack([*np.unravel_index(cells, GRID_SHAPE), np.zeros_like(cells)])
        + offsets
    )
    prior, weights = 0.5, np.zeros(offsets[-1] + 1)
    if trusted.any() and unlabelled.any():
        prior = config.prior
        if prior is None:
            prior = estimate_prior(
                _compute_trusted_margins(weight_indices, trusted, unlabelled, config),
                trusted,
                unlabelled,
            )
        weights = _minimise_risk(
            weight_indices,
            trusted / trusted.sum(),
            unlabelled / unlabelled.sum(),
            prior,
            config,
        )
    *feature_weights, bias = np.split(weights, offsets[1:])
    return QualityModel(
        prior,
        bias.item(),
        tuple(tuple(bin_weights.tolist()) for bin_weights in feature_weights),
    )


def estimate_prior(
    scores: np.ndarray, trusted: np.ndarray, unlabelled: np.ndarray
) -> float:
    """Estimate the class prior: the fraction of unlabelled texts that are high quality.

    The cells most similar to trusted text contain almost no negatives, so their share of unlabelled texts is the prior
    times their share of trusted texts. The score cutoff minimises the 90% upper confidence bound of that ratio.
    """
    order = np.argsort(-scores, kind="stable")
    trusted_share, unlabelled_share = (
        np.cumsum(counts[order]) / counts.sum() for counts in (trusted, unlabelled)
    )
    error_bound = sum(
        math.sqrt(math.log(4 / 0.1) / (2 * counts.sum()))
        for counts in (trusted, unlabelled)
    )
    candidates = np.flatnonzero(trusted_share > 0)
    cutoff = candidates[
        np.argmin(
            (unlabelled_share[candidates] + error_bound) / trusted_share[candidates]
        )
    ]
    return min(1.0, float(unlabelled_share[cutoff] / trusted_share[cutoff]))


def _extract_features(texts: Texts) -> dict[str, np.ndarray]:
    tokens = Tokens(texts)
    stats = compute_text_statistics(texts, tokens)
    n_words = stats["n_words"].clip(min=1)
    n_chars = stats["word_chars"].clip(min=1)
    n_repeated_words = tokens.total(tokens.repeats_in_text(tokens.hashes()))
    return {
        "words": stats["n_words"],
        "word_length": stats["word_chars"] / n_words,
        "symbol_share": stats["n_symbols"] / n_chars,
        "punctuation_share": texts.count(PUNCTUATION) / n_chars,
        "capital_share": texts.count(string.ascii_uppercase.encode()) / n_chars,
        "repeated_word_share": n_repeated_words / n_words,
        "repeated_window_share": stats["n_repeat_words"] / n_words,
        "repeated_line_share": stats["n_dup_lines"] / (texts.count(b"\n") + 1),
    }


def _compute_trusted_margins(
    weight_indices: np.ndarray,
    trusted: np.ndarray,
    unlabelled: np.ndarray,
    config: TrainingConfig,
) -> np.ndarray:
    """Fit a logistic regression of trusted versus unlabelled texts and return each cell's margin."""
    positive_mass = trusted / trusted.sum()
    negative_mass = unlabelled / unlabelled.sum()
    weights = _optimise_with_adam(
        weight_indices,
        lambda scores: negative_mass * scores - positive_mass * (1 - scores),
        config,
    )
    return weights[weight_indices].sum(axis=1)


def _minimise_risk(
    weight_indices: np.ndarray,
    trusted: np.ndarray,
    unlabelled: np.ndarray,
    prior: float,
    config: TrainingConfig,
) -> np.ndarray:
    """Minimise the non-negative PU risk: the sigmoid loss on positives plus that on negatives, the latter floored at 0.

    A cell's negative-class mass is its unlabelled mass minus its positive mass, which sampling noise can push below 0.
    If the total negative-class loss falls below 0, the model is overfitting and takes a gradient ascent step on it.
    """
    positive_mass = prior * trusted
    negative_mass = unlabelled - prior * trusted

    def compute_gradient(scores: np.ndarray) -> np.ndarray:
        return (
            (
                negative_mass - positive_mass
                if negative_mass @ scores >= 0
                else -negative_mass
            )
            * scores
            * (1 - scores)
        )

    return _optimise_with_adam(weight_indices, compute_gradient, config)


def _optimise_with_adam(
    weight_indices: np.ndarray,
    gradient_fn: Callable[[np.ndarray], np.ndarray],
    config: TrainingConfig,
) -> np.ndarray:
    """Run Adam with linear learning rate decay. `gradient_fn` maps cell scores to loss gradients w.r.t. the margins."""
    weights, first_moment, second_moment = np.zeros((3, sum(GRID_SHAPE) + 1))
    for step in range(1, config.steps + 1):
        scores = 0.5 + 0.5 * np.tanh(weights[weight_indices].sum(axis=1) / 2)
        gradient = np.bincount(
            weight_indices.ravel(),
            np.repeat(gradient_fn(scores), weight_indices.shape[1]),
            len(weights),
        )
        gradient += config.weight_decay * weights
        first_moment += 0.1 * (gradient - first_moment)
        second_moment += 0.01 * (gradient**2 - second_moment)
        direction = (
            first_moment
            / (1 - 0.9**step)
            / (np.sqrt(second_moment / (1 - 0.99**step)) + 1e-9)
        )
        weights -= config.learning_rate * (1 - step / config.steps) * direction
    return weights
