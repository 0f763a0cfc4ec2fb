import random

from tallyfold.operators.identity import resolve_identity_groups
from tests.builders import make_df
from tests.compare import collect_sorted_rows


def brute_force_groups(pairs: list[tuple]) -> list[tuple]:
    rows = []
    for start_key in {key for key, _ in pairs if key is not None}:
        keys, previous_keys = {start_key}, set()
        while keys != previous_keys:
            previous_keys = keys
            labels = {
                label
                for key, label in pairs
                if key in previous_keys and label is not None
            }
            keys = previous_keys | {
                key for key, label in pairs if label in labels and key is not None
            }
        rows.append((start_key, min(keys), len(keys), len(labels)))
    return sorted(rows)


def test_identity_groups_match_brute_force_search(spark):
    rng = random.Random(7)
    chain_keys = rng.sample(range(-30, 30), 60)
    pairs = [
        (key, f"link {n + offset}")
        for n, key in enumerate(chain_keys)
        for offset in (0, 1)
    ]
    pairs += [(key, "crowd") for key in range(100, 160)]
    pairs += [(rng.randrange(200, 260), f"any {rng.randrange(60)}") for _ in range(80)]
    pairs += [(None, "crowd"), (None, "link 0"), (100, None), (999, None), (999, None)]

    groups_df = resolve_identity_groups(
        make_df(spark, "id BIGINT, name STRING", pairs), "id", "name"
    )
    assert collect_sorted_rows(groups_df) == brute_force_groups(pairs)
