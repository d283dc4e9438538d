"""Models of manufacturer replies, trained on earlier claims and used to score later ones.

Each model combines a regression on a few binary features with an effects table for each
categorical feature, such as the drug. This supports any number of manufacturers, drugs or
pharmacies. Claims with identical features are aggregated into one weighted row before fitting.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import date
from functools import partial

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rxsettle.job import repeatable
from rxsettle.operators.joins import salted_lookup_join
from rxsettle.plans.replies.latest import key_replies_by_claim
from rxsettle.run import DEFAULT_RUN, Run
from rxsettle.session import materialize, scratch_scope
from rxsettle.sources.schemas import CLAIM_KEY
from rxsettle.sources.tables import Source, Tables
from rxsettle.storage import Storage
from rxsettle.workspace import Workspace

DEFAULT_SPLIT = date(2026, 5, 1)

# The inverse link and variance functions of each GLM family, as SQL expressions.
_FAMILIES = {
    "binomial": ("1 / (1 + exp(-linear))", "prediction * (1 - prediction)"),
    "gaussian": ("linear", "1"),
}


@dataclass(frozen=True)
class EffectModel:
    """A GLM on binary features (``signs``) plus effects for categorical features (``factors``).

    Each factor is fitted in turn to the residuals of the regression and the preceding factors.
    ``shrinkage`` regularizes effects towards zero, as a pseudo-count of claims with no effect.
    Null is treated as its own category, and unseen categories have no effect.
    """

    family: str
    signs: Mapping[str, str]
    factors: Sequence[str]
    shrinkage: float

    def inputs(self) -> list[Column]:
        indicators = (
            F.expr(f"double(({condition}) IS TRUE) AS {name}")
            for name, condition in self.signs.items()
        )
        return [*indicators, *(F.struct(name).alias(name) for name in self.factors)]

    def fit(self, storage: Storage, model_dir: str, train_df: DataFrame) -> None:
        """Fit to ``label`` in ``train_df`` and save to ``model_dir``, unless already saved."""
        with scratch_scope():
            weighted_df = train_df.withColumn("claims", F.lit(1))
            weighted_df = materialize(
                _aggregate_by_features(weighted_df, [*self.signs, *self.factors])
            )
            storage.publish(
                f"{model_dir}/regression", partial(self._fit_regression, weighted_df)
            )
            weighted_df = PipelineModel.load(f"{model_dir}/regression").transform(
                weighted_df
            )
            for factor in self.factors:
                storage.publish_parquet(
                    self._effects(weighted_df, factor), f"{model_dir}/{factor}"
                )
                weighted_df = self._with_effect(
                    weighted_df, model_dir, factor, self.factors
                )

    def predict(self, model_dir: str, claims_df: DataFrame) -> DataFrame:
        """Add a ``prediction`` column using the model saved in ``model_dir``."""
        claims_df = PipelineModel.load(f"{model_dir}/regression").transform(claims_df)
        for factor in self.factors:
            claims_df = self._with_effect(claims_df, model_dir, factor, ["received_id"])
        return claims_df

    def _fit_regression(self, weighted_df: DataFrame, path: str) -> None:
        # Add a neutral pseudo-observation so the fit succeeds with little or no training data.
        prior_df = weighted_df.sparkSession.range(1).selectExpr(
            *["0.5D"] * len(self.signs), "0.5D", "1L"
        )
        weighted_df = materialize(
            _aggregate_by_features(weighted_df, list(self.signs)).union(prior_df)
        )
        regression = GeneralizedLinearRegression(
            family=self.family,
            weightCol="claims",
            linkPredictionCol="linear",
            regParam=self.shrinkage / weighted_df.select(F.sum("claims")).first()[0],
            tol=1e-3,
        )
        assembler = VectorAssembler(inputCols=list(self.signs), outputCol="features")
        Pipeline(stages=[assembler, regression]).fit(weighted_df).save(path)

    def _effects(self, weighted_df: DataFrame, factor: str) -> DataFrame:
        """Estimate each category's effect from its residuals, shrinking rare categories more."""
        weight = f"sum(claims * {_FAMILIES[self.family][1]}) + {self.shrinkage}"
        effect = F.expr(f"sum(claims * (label - prediction)) / ({weight}) AS effect")
        return weighted_df.groupBy(factor).agg(
            effect, F.sum("claims").alias("group_size")
        )

    def _with_effect(
        self, df: DataFrame, model_dir: str, factor: str, id_columns: Sequence[str]
    ) -> DataFrame:
        effects_df = df.sparkSession.read.parquet(f"{model_dir}/{factor}")
        return (
            salted_lookup_join(
                df,
                effects_df.drop("group_size"),
                [factor],
                id_columns,
                sizes=effects_df,
            )
            .withColumn("linear", F.expr("linear + coalesce(effect, 0)"))
            .withColumn("prediction", F.expr(_FAMILIES[self.family][0]))
            .drop("effect")
        )


REJECTION_MODEL = EffectModel(
    "binomial",
    signs={
        "discount_scheme": "indicator_340b_yn",
        "has_warnings": "pde_error_cnt > 0",
        "filed_late": "datediff(received_dt, srvc_dt) > 30",
        "high_dose": "try_divide(quantity_dispensed, days_supply) >= 4",
        "adjustment": "src_claim_type_cd = 'A'",
        "deletion": "src_claim_type_cd = 'D'",
    },
    factors=["mfr_id", "data_src_cd", "srvc_npi_num"],
    shrinkage=4.0,
)
DELAY_MODEL = EffectModel(
    "gaussian",
    signs={"discount_scheme": "indicator_340b_yn"},
    factors=["mfr_id", "drug_id"],
    shrinkage=1.0,
)


@repeatable
def reply_refusal_model(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    run: Run = DEFAULT_RUN,
    split: date = DEFAULT_SPLIT,
) -> DataFrame:
    """Predict the probability of a first-reply error for claims received on or after ``split``."""
    workspace = Workspace(spark, source, output)
    is_rejected = F.min_by(F.isnotnull("mra_error_cd_1"), "mra_received_id").alias(
        "refused"
    )
    is_past = (F.col("received_dt") < split).alias("is_past")
    claims_df = _get_claims_with_outcome(workspace, is_rejected)
    claims_df = materialize(
        claims_df.select("received_id", "refused", is_past, *REJECTION_MODEL.inputs())
    )
    train_df = claims_df.filter("is_past AND refused IS NOT NULL").selectExpr(
        "*", "double(refused) label"
    )
    model_dir = workspace.path("models", "reply_refusal", run.id)
    REJECTION_MODEL.fit(workspace.storage, model_dir, train_df)
    predictions_df = REJECTION_MODEL.predict(model_dir, claims_df.filter("NOT is_past"))
    return predictions_df.selectExpr("received_id", "refused", "prediction AS score")


@repeatable
def reply_delay_model(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    run: Run = DEFAULT_RUN,
    split: date = DEFAULT_SPLIT,
) -> DataFrame:
    """Predict days to first reply for claims whose first notice was sent on or after ``split``.

    Delays are long-tailed, so the target is log-transformed and the fit approximates the median
    delay.
    """
    workspace = Workspace(spark, source, output)
    claims_df = materialize(
        _get_claims_with_outcome(workspace, F.min("insert_ts").alias("first_reply_ts"))
        .filter("mrn_process_dt IS NOT NULL")
        .select(
            "received_id",
            F.datediff("first_reply_ts", "mrn_process_dt").alias("actual_days"),
            (F.col("mrn_process_dt") < split).alias("is_past"),
            *DELAY_MODEL.inputs(),
        )
    )
    train_df = claims_df.filter("is_past AND actual_days IS NOT NULL")
    train_df = train_df.withColumn("label", F.expr("log1p(greatest(actual_days, 0))"))
    model_dir = workspace.path("models", "reply_delay", run.id)
    DELAY_MODEL.fit(workspace.storage, model_dir, train_df)
    return DELAY_MODEL.predict(model_dir, claims_df.filter("NOT is_past")).selectExpr(
        "received_id",
        "actual_days",
        "greatest(expm1(prediction), 0D) AS predicted_days",
    )


def _get_claims_with_outcome(tables: Tables, outcome: Column) -> DataFrame:
    """Join claims to their details and to ``outcome``, aggregated over their replies."""
    replies_df = key_replies_by_claim(
        tables["claim_replies"], ["mra_error_cd_1", "insert_ts"]
    )
    outcomes_df = replies_df.groupBy(*CLAIM_KEY).agg(outcome)
    return tables.with_details(tables["claims"]).join(outcomes_df, CLAIM_KEY, "left")


def _aggregate_by_features(
    weighted_df: DataFrame, feature_columns: Sequence[str]
) -> DataFrame:
    """Return the weighted mean ``label`` and total ``claims`` for each feature combination."""
    mean_label = F.expr("sum(label * claims) / sum(claims) AS label")
    return weighted_df.groupBy(*feature_columns).agg(
        mean_label, F.sum("claims").alias("claims")
    )
