"""Embeddings rank a user's own products above others."""

import random
from collections import defaultdict

import numpy as np

from clickprep.plans import jobs, recommender
from tests.conftest import data_dir


def test_real_pairs_score_higher_than_random_ones(spark):
    found = jobs.train_recommender(spark, data_dir("sf0.01")).collect()
    vectors = {(r.entity, r.id): np.array(r.embedding) for r in found}
    assert len(vectors) == len(found) and all(v.shape == (16,) and np.isfinite(v).all() for v in vectors.values())
    pairs = jobs.clean_events(spark, data_dir("sf0.01")).select("user_id", "product_id").dropna().distinct().collect()
    products = sorted({p for _, p in pairs})
    assert set(vectors) == {("user", str(u)) for u, _ in pairs} | {("product", p) for p in products}
    own, rng, wins = defaultdict(set), random.Random(1), []
    for user, product in pairs:
        own[user].add(product)
    for user, product in pairs:
        other = rng.choice(products)
        while other in own[user]:
            other = rng.choice(products)
        real, drawn = [vectors["user", str(user)] @ vectors["product", p] for p in (product, other)]
        wins.append((real > drawn) + (real == drawn) / 2)
    assert np.mean(wins) > 0.75


def test_no_events(spark, tmp_path):
    events = jobs.clean_events(spark, data_dir("sf0.001")).limit(0)
    assert recommender.train_recommender(events, f"{tmp_path}/table").count() == 0
