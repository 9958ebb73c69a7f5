"""Wide models trained within the tasks, against the same models trained by a job per scan. All cases are made up."""

from concurrent.futures import ThreadPoolExecutor

import numpy as np
import pytest
from casesift.training.lockstep import AllReduce

NUM_FOLDS = 2


def assert_same_outcomes(found: list[tuple], expected: list[tuple]) -> None:
    for one, other in zip(found, expected, strict=True):
        assert one._asdict() == pytest.approx(other._asdict(), abs=1e-9)


@pytest.mark.parametrize(("size", "length"), [(1, 4), (3, 2), (5, 10_001)])
def test_tasks_divide_long_sums_and_join_them_again(tmp_path, size, length):
    turns = np.random.default_rng(0).normal(size=(6, size, 2, length))

    def take_part(rank: int) -> np.ndarray:
        team = AllReduce(str(tmp_path), rank, size, 2)
        parts = [team.part_of_sum(shares[rank]) for shares in turns]
        assert np.allclose(parts, turns.sum(axis=1)[..., team.part(length)])
        return np.array([team.joined(part) for part in parts])

    with ThreadPoolExecutor(size) as pool:
        first, *others = pool.map(take_part, range(size))
    assert np.allclose(first, turns.sum(axis=1)) and all(
        np.array_equal(first, own) for own in others
    )
