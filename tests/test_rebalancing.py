"""Overnight plans against the definition: balances are met in full and no exchange of ways would be shorter."""

import itertools
import math

import numpy as np
import pytest

from velotrips.operators import rebalancing


def _saved_by_change(carried, spare, missing, km):
    """The most kilometres that a change of the plan saves with as many bikes carried. Changes are closed rounds
    over stations: a bike more on one way, a bike less on another, or a station's unused bike or gap instead."""
    rows, columns = km.shape
    step = np.full((rows + columns + 1,) * 2, np.inf)
    step[:rows, rows:-1] = km
    step[rows:-1, :rows] = np.where(carried.T > 0, -km.T, np.inf)
    sent, got = carried.sum(axis=1), carried.sum(axis=0)
    if spare.sum() > missing.sum():
        step[-1, :rows], step[:rows, -1] = np.where(sent < spare, 0, np.inf), np.where(sent > 0, 0, np.inf)
    else:
        step[rows:-1, -1], step[-1, rows:-1] = np.where(got < missing, 0, np.inf), np.where(got > 0, 0, np.inf)
    np.fill_diagonal(step, 0)
    for k in range(len(step)):
        step = np.minimum(step, step[:, k, None] + step[k])
    return -np.diag(step).min()


def _km(a, b):
    lat, lng, to_lat, to_lng = map(math.radians, (a.latitude, a.longitude, b.latitude, b.longitude))
    half = math.sin((to_lat - lat) / 2) ** 2 + math.cos(lat) * math.cos(to_lat) * math.sin((to_lng - lng) / 2) ** 2
    return 2 * 6371 * math.asin(min(1, math.sqrt(half)))


def test_least_driving_equals_trying_all_ways():
    rng = np.random.default_rng(3)
    for _ in range(60):
        spare, missing = rng.integers(1, 4, rng.integers(1, 4)), rng.integers(1, 4, rng.integers(1, 4))
        km = rng.integers(0, 9, (len(spare), len(missing))).astype(float)
        carried = rebalancing.least_driving(spare, missing, km)
        assert (carried.sum(axis=1) <= spare).all() and (carried.sum(axis=0) <= missing).all() and (carried >= 0).all()
        few, many, way = np.repeat(np.arange(len(spare)), spare), np.repeat(np.arange(len(missing)), missing), km
        if len(few) > len(many):
            few, many, way = many, few, km.T
        assert carried.sum() == len(few)
        least = min(sum(way[i, j] for i, j in zip(few, order)) for order in set(itertools.permutations(many.tolist(), len(few))))
        assert np.isclose((carried * km).sum(), least)
