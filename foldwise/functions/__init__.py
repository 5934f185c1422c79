"""Column functions. Scalar and text functions are native expressions; wide-vector functions use Arrow."""

from foldwise.functions.scalars import (
    constant,
    expand_basis,
    random_bits,
    row_mean,
    sigmoid,
    softplus,
    to_label,
)
from foldwise.functions.text import item_id, item_path, split_sites, split_triplet
from foldwise.functions.vectors import (
    interleave,
    is_sound,
    l2_normalize,
    layer_normalize,
    triplet_verdict,
    vector_distance,
    vector_length,
)

__all__ = [
    "constant",
    "expand_basis",
    "interleave",
    "is_sound",
    "item_id",
    "item_path",
    "l2_normalize",
    "layer_normalize",
    "random_bits",
    "row_mean",
    "sigmoid",
    "softplus",
    "split_sites",
    "split_triplet",
    "to_label",
    "triplet_verdict",
    "vector_distance",
    "vector_length",
]
