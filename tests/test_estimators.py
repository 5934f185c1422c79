import numpy as np
import pandas as pd
import pytest
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import SQLTransformer, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.ml.tuning import CrossValidator, ParamGridBuilder

from foldwise.models import estimators
from foldwise.models.chains import ChainSpec, fit_chains
from foldwise.models.estimators import Imputation, KernelChain, Standardization
from tests import brute_force
from tests.helpers import to_pandas, to_spark

FEATURE_NAMES = ["u", "v", "flat", "never"]


def make_disc_dataset(n_rows: int, seed: int) -> pd.DataFrame:
    """Generate data with a circular class boundary over two features of very different scales.

    Includes missing values, a constant column and an all-NaN column.
    """
    rng = np.random.default_rng(seed)
    u, v = rng.normal(size=(2, n_rows))
    pdf = pd.DataFrame(
        {"u": 1000 * u + 5000, "v": v / 100, "flat": 1e6 + 0.1, "never": np.nan}
    )
    return (
        pdf.mask(rng.random(pdf.shape) < 0.03)
        .assign(label=(u**2 + v**2 < 1).astype(float))
        .reset_index()
    )


def test_kernel_chain_pipeline_scores_match_after_save_and_load(spark, tmp_path):
    row_filter = SQLTransformer(statement="SELECT * FROM __THIS__ WHERE index >= 10")
    Pipeline(stages=[row_filter, KernelChain(inputCols=FEATURE_NAMES, cost=3)]).save(
        str(tmp_path / "recipe")
    )
    model = Pipeline.load(str(tmp_path / "recipe")).fit(
        to_spark(spark, make_disc_dataset(600, 0))
    )
    test_pdf = make_disc_dataset(300, 1)
    model.save(str(tmp_path / "model"))
    loaded_model = PipelineModel.load(str(tmp_path / "model"))
    scored, rescored = (
        to_pandas(m.transform(to_spark(spark, test_pdf)), "index")
        for m in (model, loaded_model)
    )
    pd.testing.assert_frame_equal(scored, rescored, check_exact=True)
    pd.testing.assert_frame_equal(
        scored[test_pdf.columns], test_pdf[10:].reset_index(drop=True)
    )
    assert brute_force.auc(scored.label, scored.rawPrediction) > 0.96


def test_cross_validator_fits_param_grid_in_one_call_per_fold(spark, monkeypatch):
    spec_counts = []
    monkeypatch.setattr(
        estimators,
        "fit_chains",
        lambda *args: spec_counts.append(len(args[2])) or fit_chains(*args),
    )
    chain = KernelChain(inputCols=FEATURE_NAMES, keyCol="index", kernelError=0.1)
    grid = ParamGridBuilder().addGrid(chain.gamma, [5000.0, 0.5, 900.0]).build()
    cv = CrossValidator(
        estimator=chain,
        estimatorParamMaps=grid,
        evaluator=BinaryClassificationEvaluator(),
        seed=0,
    )
    cv_model = cv.setNumFolds(2).fit(to_spark(spark, make_disc_dataset(500, 0)))
    assert cv_model.bestModel.fitted().classifier.gamma == 0.5 and spec_counts == [
        3,
        3,
        1,
    ]


def test_imputer_and_scaler_work_in_spark_ml_pipeline(spark):
    pdf = make_disc_dataset(201, 0)
    stages = [
        Imputation(inputCols=FEATURE_NAMES, strategy="median"),
        Standardization(inputCols=FEATURE_NAMES[:3]),
    ]
    stages += [
        VectorAssembler(inputCols=FEATURE_NAMES[:2], outputCol="features"),
        LinearRegression(),
    ]
    df = to_spark(spark, pdf)
    actual = to_pandas(
        Pipeline(stages=stages).fit(df).transform(df).drop("features"), "index"
    )
    imputed = pdf.u.fillna(pdf.u.median())
    np.testing.assert_allclose(
        actual.u, (imputed - imputed.mean()) / imputed.std(ddof=0), atol=1e-9
    )
    assert "never" not in actual and actual.prediction.mean() == pytest.approx(
        pdf.label.mean()
    )


def test_chain_is_near_optimal_and_ignores_unlabelled_rows(spark):
    pdf = make_disc_dataset(200, 2).assign(
        own=lambda frame: frame.label.where(frame.index < 120, -1),
        ones=1.0,
        none=np.nan,
    )
    perturbed_pdf = pdf.assign(u=pdf.u.where(pdf.index < 120, 1e9))
    specs = [ChainSpec("own", cost=2.0), ChainSpec("ones"), ChainSpec("none")]
    chain, single_class_chain, empty_chain = fit_chains(
        to_spark(spark, pdf), FEATURE_NAMES, specs, "index"
    )
    (refitted_chain,) = fit_chains(
        to_spark(spark, perturbed_pdf), FEATURE_NAMES, specs[:1], "index"
    )
    x = pdf[FEATURE_NAMES][:120].to_numpy()
    sign = 2 * pdf.label[:120].to_numpy() - 1
    np.testing.assert_allclose(chain.figures(x), refitted_chain.figures(x), atol=1e-9)
    assert (
        np.isnan(single_class_chain.figures(x)[:, 1]).all()
        and not empty_chain.figures(x)[:, 0].any()
    )

    def compute_gram_matrix(points):
        return np.exp(-np.square(points[:, None] - points).sum(axis=2) / 3)

    imputed = pdf[FEATURE_NAMES[:2]][:120].apply(lambda col: col.fillna(col.mean()))
    model = chain.classifier
    l2_penalty = (
        model.weights @ compute_gram_matrix(model.landmarks) @ model.weights / 2
    )
    primal = l2_penalty + 2 * (1 - sign * chain.figures(x)[:, 1]).clip(0).sum()
    exact_gram = compute_gram_matrix(
        ((imputed - imputed.mean()) / imputed.std(ddof=0)).to_numpy()
    )
    assert primal < 1.05 * brute_force.maximize_svm_dual(
        exact_gram, sign, 2 * sign.clip(max=0), 2 * sign.clip(0)
    )
