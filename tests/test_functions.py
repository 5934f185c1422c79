import math

import pytest
from pyspark.sql.functions import array, col, lit

from foldwise import functions as fn
from foldwise.runtime import create_local_df


@pytest.fixture
def evaluate(spark):
    df = spark.sql(
        "SELECT 1D AS one, 3D AS three, double('nan') AS nan, 800D AS large, double(NULL) AS absent"
    )
    return lambda *columns: list(df.select(*columns).collect()[0])


def vector(*values):
    return array(*map(lit, values)).cast("array<float>")


def test_row_mean_is_null_if_any_value_is_missing(evaluate):
    means = (fn.row_mean(["one", other]) for other in ("three", "nan", "absent"))
    assert evaluate(*means) == [2.0, None, None]


def test_expand_basis_nulls_only_missing_and_overflowing_terms(evaluate):
    (terms,) = evaluate(fn.expand_basis(["large", "nan"]))
    assert terms == pytest.approx(
        [800, None, 640_000, None, None, None, math.cos(800), None, 1]
    )


def test_sigmoid_and_softplus_are_stable_for_large_inputs(evaluate):
    large = col("large")
    assert evaluate(
        fn.softplus(large), fn.softplus(-large), fn.sigmoid(large), fn.sigmoid(-large)
    ) == [800, 0, 1, 0]


def test_to_label_threshold_is_exclusive(evaluate):
    assert evaluate(
        *(fn.to_label(lit(p).cast("double")) for p in (0.5, 0.5001, None))
    ) == [0, 1, None]


def test_split_sites_splits_by_code_point(evaluate):
    actual = evaluate(
        *(fn.split_sites(lit(sequence), 2) for sequence in ("a\U0001f9ec", "abc"))
    )
    assert actual == [["a", "\U0001f9ec"], None]


def test_split_triplet_splits_only_on_ascii_whitespace(evaluate):
    lines = (" 01\t2  3\r", "1 2 3", "1,2,3", "1 2 3 4")
    assert evaluate(*(fn.split_triplet(lit(line)) for line in lines)) == [
        ["01", "2", "3"],
        None,
        None,
        None,
    ]


def test_builds_item_paths_and_extracts_item_ids(evaluate):
    paths = evaluate(
        fn.item_path(lit("7"), "food"), fn.item_path(lit("123456"), "food")
    )
    assert paths == ["food/00007.jpg", "food/123456.jpg"]
    assert evaluate(
        *(fn.item_id(lit(name)) for name in ("007.jpg", "7.JPG", ".jpg"))
    ) == ["007", None, ""]


def test_valid_vectors_have_expected_length_and_finite_values(evaluate):
    vectors = [
        vector(1.0, value) for value in (2.0, None, math.nan, math.inf, -math.inf)
    ]
    vectors += [vector(1.0), lit(None).cast("array<float>")]
    assert evaluate(*(fn.is_sound(v, 2) for v in vectors)) == [True] + [False] * 6


def test_vector_distance_and_triplet_verdict(evaluate):
    a, b = vector(0.0, 0.0), vector(3.0, 4.0)
    assert evaluate(
        fn.vector_distance(a, b), fn.vector_distance(a, b, squared=True)
    ) == [5, 25]
    near, far = lit(1 + 1e-12), lit(1.0)
    predictions = (
        fn.triplet_verdict(far, far),
        fn.triplet_verdict(near, far),
        fn.triplet_verdict(near, far, 9),
    )
    assert evaluate(*predictions) == [1, 0, 1]


def test_l2_and_layer_normalization(evaluate):
    unit_vector, zero_vector, layer_normalized = evaluate(
        fn.l2_normalize(vector(3.0, 4.0)),
        fn.l2_normalize(vector(0.0)),
        fn.layer_normalize(vector(1.0, 3.0), 2.0, 1.0),
    )
    assert (unit_vector, zero_vector) == ([0.6, 0.8], [0.0])
    assert layer_normalized == pytest.approx(
        [1 - 2 / math.sqrt(1.00001), 1 + 2 / math.sqrt(1.00001)]
    )


def test_interleave(evaluate):
    assert evaluate(fn.interleave(vector(1, 2), vector(3, 4), vector(5, 6))) == [
        [1, 3, 5, 2, 4, 6]
    ]


def test_vector_distance_handles_mixed_lengths_and_nulls_in_one_batch(spark):
    pairs = [
        ([1.0], [3.0]),
        (None, [1.0]),
        ([0.0, 0.0], [3.0, 4.0]),
        ([1.0], [1.0, 2.0]),
        ([], []),
        ([5.0], [4.0]),
    ]
    df = create_local_df(spark, "a array<double>, b array<double>", pairs).coalesce(1)
    assert [row[0] for row in df.select(fn.vector_distance("a", "b")).collect()] == [
        2,
        None,
        5,
        None,
        0,
        1,
    ]
