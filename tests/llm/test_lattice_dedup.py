"""Links of near vectors at the similarities where a lattice may miss them."""

import numpy as np
import pytest

from lakeforge.llm.lattice_dedup import cells, embedding_near_duplicates


@pytest.mark.parametrize("cosine, least", [(0.93, 0.98), (0.905, 0.95)])
def test_pairs_are_linked(spark, cosine, least):
    rng = np.random.default_rng(4)
    a = rng.normal(size=(1500, 64))
    a /= np.linalg.norm(a, axis=1)[:, None]
    side = rng.normal(size=(1500, 64))
    side -= (side * a).sum(axis=1)[:, None] * a
    side /= np.linalg.norm(side, axis=1)[:, None]
    b = cosine * a + (1 - cosine**2) ** 0.5 * side
    rows = [(i, x.tolist()) for i, x in enumerate(np.concatenate([a, b]))]
    found = {r.vec_id: r for r in embedding_near_duplicates(spark.createDataFrame(rows, "vec_id LONG, embedding ARRAY<DOUBLE>")).collect()}
    linked = sum(found[i].n_links > 0 and found[i + 1500].component_id == found[i].component_id for i in range(1500))
    assert linked >= least * 1500


def test_tables_share_no_cells():
    rng = np.random.default_rng(5)
    unit = rng.normal(size=(2000, 64))
    codes = cells(unit / np.linalg.norm(unit, axis=1)[:, None])
    seen = [set(codes[:, t].ravel().tolist()) for t in range(codes.shape[1])]
    assert sum(map(len, seen)) == len(set().union(*seen))
