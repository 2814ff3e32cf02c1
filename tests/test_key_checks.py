"""Compare block-based foreign key checks with a plain Python membership check."""

from __future__ import annotations

from tests.support.frames import make_df, collect_sorted_tuples
from tiffin.operators.rules import find_dangling_ids


def test_dangling_ids_are_exact_at_block_boundaries():
    ids = [-(2**63), *range(-130, 130), 2**63 - 1]
    parent_ids = {"a": ids[1::3], "b": ids[::2]}
    child_df = make_df("a bigint, b bigint", [(id_, id_) for id_ in (*ids, *ids, None)])
    parent_dfs = {
        column: make_df("id bigint", zip([*values, None]))
        for column, values in parent_ids.items()
    }
    expected = [
        (column, id_)
        for column in parent_ids
        for id_ in ids
        if id_ not in parent_ids[column]
    ]
    assert collect_sorted_tuples(find_dangling_ids(child_df, parent_dfs)) == expected
