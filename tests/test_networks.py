import numpy as np
import pandas as pd
import pytest
from foldwise.models.linear import FitError
from foldwise.models.merging import merge_in_order
from foldwise.operators.splits import assign_batches
from tests.helpers import to_pandas


@pytest.fixture(scope="module")
def quadrants():
    """Return an XOR dataset: each class occupies two opposite quadrants, so they are not linearly separable."""
    x = np.random.default_rng(0).normal(size=(3000, 2))
    pdf = pd.DataFrame(
        {"features": list(x), "label": (x.prod(axis=1) > 0).astype(int)}
    ).reset_index()
    return pdf.assign(held_out=pdf.index % 5 == 0)


@pytest.mark.parametrize("tasks", [2, 3, 4])
def test_merge_tree_is_independent_of_input_order_and_partitioning(spark, tasks):
    indices = np.random.default_rng(tasks).permutation([0, 1, 2, 4, 5, 9, 10]).tolist()
    results_rdd = spark.sparkContext.parallelize(
        [(index, str(index)) for index in indices], tasks
    )
    assert (
        merge_in_order(results_rdd, 11, "({} {})".format, fan_in=3)
        == "((((0 1) 2) (4 5)) (9 10))"
    )
