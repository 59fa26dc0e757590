"""Training pipelines for the six risk classifiers. Each fits all of its stages on the given training set."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from riskfusion.ml import bayes, resampling
from riskfusion.ml.forest import Forest, ForestSettings
from riskfusion.ml.knn import KnnClassifier
from riskfusion.ml.logistic import Penalty, fit_logistic
from riskfusion.ml.model import Balance, Encoder, RiskModel
from riskfusion.ml.moments import Moments, TrainingSet
from riskfusion.ml.preprocessing import (
    Scaler,
    fit_pca,
    select_by_anova,
    standard_scaler,
)
from riskfusion.operators.neighbours import NeighbourIndex
from riskfusion.presets import AREA_DAY_KEY, CLASSES
from riskfusion.storage import store

# Number of same-class nearest neighbours that SMOTE can interpolate towards.
KNN_SMOTE_NEIGHBOURS = 2
FOREST_SMOTE_NEIGHBOURS = 5


def gaussian_nb(
    train: TrainingSet, scale: Callable[[Moments], Scaler] = standard_scaler
) -> RiskModel:
    """Fit Gaussian naive Bayes with priors that favour minority classes."""
    scaler, classifier = bayes.gaussian_nb(train.moments, scale)
    return RiskModel(Encoder(scaler), classifier)


def complement_nb(train: TrainingSet) -> RiskModel:
    """Fit complement naive Bayes on min-max scaled features."""
    scaler, classifier = bayes.complement_nb(train.moments)
    return RiskModel(Encoder(scaler), classifier)


def knn(train: TrainingSet, k: int = 3, metric: str = "manhattan") -> RiskModel:
    """Fit an exact k-nearest neighbours classifier on all standardised features."""
    encoder = Encoder(standard_scaler(train.moments))
    index = NeighbourIndex(
        encoder.encode(train.rows).select(*AREA_DAY_KEY, "target", "point"), k
    )
    return RiskModel(encoder, KnnClassifier(index, k, metric))


def fit_logistic_grid(
    train: TrainingSet, penalties: Sequence[Penalty]
) -> list[RiskModel]:
    """Fit one class-balanced logistic regression per penalty on standardised features."""
    encoder = Encoder(standard_scaler(train.moments))
    return [
        RiskModel(encoder, classifier)
        for classifier in fit_logistic(
            encoder.encode(train.rows), train.moments, penalties
        )
    ]


def logistic(train: TrainingSet, penalty: Penalty = Penalty("l1", 0.5)) -> RiskModel:
    """Fit a class-balanced logistic regression on standardised features, with an L1 penalty by default."""
    return fit_logistic_grid(train, [penalty])[0]


def fit_pca_encoder(train: TrainingSet) -> Encoder:
    """Fit an encoder that applies ANOVA feature selection, standardisation and PCA."""
    scaler = select_by_anova(train.moments)
    return Encoder(scaler, fit_pca(train.rows, scaler))


def apply_smote(
    train: TrainingSet, encoder: Encoder, n_neighbours: int = KNN_SMOTE_NEIGHBOURS
) -> DataFrame:
    """Encode the training rows and oversample minority classes to the majority class size."""
    return resampling.smote(
        encoder.encode(train.rows),
        AREA_DAY_KEY,
        train.moments.class_sizes,
        n_neighbours,
    )


def apply_smote_tomek(train: TrainingSet, encoder: Encoder) -> DataFrame:
    """Encode the training rows, oversample minority classes and flag Tomek links as ``removed``."""
    encoded_df = encoder.encode(train.rows)
    return resampling.smote_tomek(
        encoded_df, AREA_DAY_KEY, train.moments.class_sizes, FOREST_SMOTE_NEIGHBOURS
    )


def reduced_knn(
    train: TrainingSet, k: int = 7, smote_neighbours: int = KNN_SMOTE_NEIGHBOURS
) -> RiskModel:
    """Fit a Manhattan-distance k-NN classifier after feature selection, PCA and SMOTE."""
    encoder = fit_pca_encoder(train)
    class_sizes = train.moments.class_sizes
    resampled_df = apply_smote(train, encoder, smote_neighbours).select(
        *resampling.RESAMPLED_KEY, "point"
    )
    oversampled = resampling.can_grow(class_sizes, smote_neighbours)
    balance = _build_class_balance(
        (
            dict.fromkeys(class_sizes, max(class_sizes.values()))
            if oversampled
            else class_sizes
        ),
        oversampled,
    )
    return RiskModel(
        encoder, KnnClassifier(NeighbourIndex(resampled_df, k), k, "manhattan"), balance
    )


def forest(
    train: TrainingSet, settings: ForestSettings = ForestSettings()
) -> RiskModel:
    """Fit a class-weighted random forest after feature selection, SMOTE and Tomek link removal."""
    encoder = Encoder(select_by_anova(train.moments))
    resampled_df = apply_smote_tomek(train, encoder)
    cleaned_df = store(
        resampled_df.filter("NOT removed").select(*resampling.RESAMPLED_KEY, "point")
    )
    class_sizes = dict(cleaned_df.groupBy("target").count().collect())
    balance = _build_class_balance(
        class_sizes,
        resampling.can_grow(train.moments.class_sizes, FOREST_SMOTE_NEIGHBOURS),
    )
    return RiskModel(
        encoder,
        Forest.fit(
            cleaned_df, resampling.RESAMPLED_KEY, sum(class_sizes.values()), settings
        ),
        balance,
    )


def _build_class_balance(class_sizes: dict[int, int], oversampled: bool) -> Balance:
    return Balance(
        [class_sizes.get(code, 0) for code in CLASSES], fell_back=not oversampled
    )
