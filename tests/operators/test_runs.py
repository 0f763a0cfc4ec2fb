from itertools import groupby, product

from tallyfold.operators.runs import assign_run_ids
from tests.builders import make_df
from tests.compare import collect_sorted_rows


def test_assigns_run_ids_across_blocks_for_all_flag_patterns(spark):
    blocks = [1, 1, 1, 2, 4, 4, 5]
    rows, expected = [], []
    for key, flags in enumerate(product([True, False], repeat=len(blocks))):
        rows += [
            (key, blocks[position], position, flag)
            for position, flag in enumerate(flags)
        ]
        runs = [
            list(run)
            for flag, run in groupby(range(len(flags)), flags.__getitem__)
            if flag
        ]
        expected += [
            (key, position, run_id)
            for run_id, run in enumerate(runs, 1)
            for position in run
        ]

    flagged_df = make_df(spark, "key INT, block INT, place INT, flag BOOLEAN", rows)
    runs_df = assign_run_ids(flagged_df, ["key"], "block", "place", "flag", "run")
    assert collect_sorted_rows(runs_df, "key", "place", "run") == expected
