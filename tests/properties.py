"""Brute-force NumPy and pandas checks for results that cannot be expressed in SQL."""

from __future__ import annotations

import numpy as np
import pandas as pd

from tests.datasets import reference_uniform_hash
from tests.support import load, get_ids_and_vectors

USER_ITEM_KEY = ["user_id", "item_id"]


def read_complete_rows(data: str, table: str = "train_ratings") -> pd.DataFrame:
    """Read a ratings table, dropping rows with a null user, item or rating."""
    ratings = load(data, table).dropna(subset=[*USER_ITEM_KEY, "rating"])
    return ratings.astype({"user_id": "int64", "item_id": "int64", "rating": "float64"})


def side_vectors(result: pd.DataFrame, side: str) -> pd.DataFrame:
    """Return a fitted model's user or item factors as a matrix indexed by id."""
    ids, vectors = get_ids_and_vectors(result[result.side == side], "raw_id")
    return pd.DataFrame(vectors, ids)


def read_stored_vectors(folder: str, side: str) -> pd.DataFrame:
    """Read the stored user or item factors as a matrix indexed by id."""
    ids, vectors = get_ids_and_vectors(load(folder, f"{side}_factors"), f"{side}_id")
    return pd.DataFrame(vectors, ids)


def solve_side(
    ratings: pd.DataFrame, side: str, fixed_factors: pd.DataFrame, reg: float
) -> pd.DataFrame:
    """Solve the regularized normal equations for one side, holding the other side fixed."""
    other_key = "item_id" if side == "user" else "user_id"
    solutions = {}
    for key, group in ratings.groupby(f"{side}_id"):
        factors = fixed_factors.loc[group[other_key]].to_numpy()
        normal_matrix = factors.T @ factors + reg * len(group) * np.eye(
            fixed_factors.shape[1]
        )
        solutions[key] = np.linalg.solve(
            normal_matrix, factors.T @ group.rating.to_numpy()
        )
    return pd.DataFrame(solutions).T


def standardize_vectors(vectors: np.ndarray) -> np.ndarray:
    """Compute z-scores using the population standard deviation; constant dimensions become 0."""
    std = np.where(np.ptp(vectors, axis=0) > 0, vectors.std(axis=0), np.inf)
    return (vectors - vectors.mean(axis=0)) / std


def pairwise_distances(points: np.ndarray) -> np.ndarray:
    """Return the Euclidean distance matrix, with infinity on the diagonal."""
    distances = np.array([np.linalg.norm(points - point, axis=1) for point in points])
    np.fill_diagonal(distances, np.inf)
    return distances


def principal_axes(z: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the top two PCA components (largest loading positive) and explained variance ratios."""
    _, singular_values, axes = np.linalg.svd(z, full_matrices=False)
    components = np.array(
        [axis * np.sign(axis[np.abs(axis).argmax()]) for axis in axes[:2]]
    )
    return components, singular_values[:2] ** 2 / np.sum(singular_values**2)


def neighbor_preservation(z: np.ndarray, embedding: np.ndarray, k: int = 10) -> float:
    """Return the mean fraction of each point's k nearest neighbors preserved in the embedding."""
    original_knn, embedded_knn = (
        pairwise_distances(p).argsort(axis=1)[:, :k] for p in (z, embedding)
    )
    return (
        original_knn[:, :, None] == embedded_knn[:, None, :]
    ).sum() / original_knn.size


def check_als_fit(result: pd.DataFrame, data: str, reg: float = 0.01) -> None:
    """Check id coverage, the user normal equations, and that MSE beats the item-mean baseline."""
    ratings = read_complete_rows(data)
    users = side_vectors(result, "user")
    items = side_vectors(result, "item")
    assert list(users.index) == sorted(set(ratings.user_id))
    assert list(items.index) == sorted(set(ratings.item_id))
    np.testing.assert_allclose(
        users, solve_side(ratings, "user", items, reg), atol=1e-4
    )
    predicted = np.einsum(
        "ij,ij->i", users.loc[ratings.user_id], items.loc[ratings.item_id]
    )
    item_means = ratings.groupby("item_id").rating.transform("mean")
    assert np.mean((predicted - ratings.rating) ** 2) < np.mean(
        (item_means - ratings.rating) ** 2
    )


def entry_matrix(result: pd.DataFrame, id_col: str) -> pd.DataFrame:
    """Pivot (id, dim, factor_value) rows into a matrix indexed by id."""
    return result.pivot(index=id_col, columns="dim", values="factor_value")


def check_refresh(result: pd.DataFrame, data: str, iterations: int = 5) -> None:
    """Check refreshed factors against reference ALS iterations that solve one id at a time."""
    expected = {"item": read_stored_vectors(data, "item")}
    ratings = read_complete_rows(data)
    ratings = ratings[ratings.item_id.isin(expected["item"].index)]
    for _ in range(iterations):
        expected["user"] = solve_side(ratings, "user", expected["item"], 0.01)
        expected["item"] = solve_side(ratings, "item", expected["user"], 0.01)
    for side, vectors in expected.items():
        actual = entry_matrix(result[result.side == side], "raw_id")
        assert list(actual.index) == list(vectors.index)
        np.testing.assert_allclose(actual, vectors, atol=1e-8)


def check_fold_in(result: pd.DataFrame, data: str) -> None:
    """Check that each new user in the rating feed has the exact least-squares vector."""
    items = read_stored_vectors(data, "item")
    events = read_complete_rows(data, "rating_feed")
    is_new_user = ~events.user_id.isin(load(data, "user_factors").user_id)
    events = events[is_new_user & events.item_id.isin(items.index)].drop_duplicates(
        "event_id"
    )
    expected = solve_side(events, "user", items, 0.01)
    actual = entry_matrix(result, "user_id")
    assert list(actual.index) == list(expected.index)
    np.testing.assert_allclose(actual, expected, atol=1e-9)


def _mean_auc(scores: pd.DataFrame, positives: pd.DataFrame) -> float:
    n_positive = positives.sum(axis=1)
    n_pairs = n_positive * (positives.shape[1] - n_positive)
    u_statistic = (scores.rank(axis=1) * positives).sum(axis=1) - n_positive * (
        n_positive + 1
    ) / 2
    return (u_statistic / n_pairs)[n_pairs > 0].mean()


def check_warp_fit(result: pd.DataFrame, data: str) -> float:
    """Check for one finite vector per id and a mean AUC above the popularity baseline; return the AUC."""
    ratings = read_complete_rows(data)
    positives = pd.crosstab(ratings.user_id, ratings.item_id) > 0
    users = side_vectors(result, "user")
    items = side_vectors(result, "item")
    assert list(users.index) == list(positives.index)
    assert list(items.index) == list(positives.columns)
    scores = users @ items.T + result[result.side == "item"].set_index("raw_id").bias
    assert np.isfinite(scores.to_numpy()).all()
    auc = _mean_auc(scores, positives)
    assert auc > _mean_auc(scores * 0 + positives.sum(), positives)
    return auc


def check_masked_lists(
    result: pd.DataFrame, data: str, k: int, min_lift: float
) -> None:
    """Check list length, exclusion of seen items, metrics, and lift over the popularity baseline."""
    pairs = read_complete_rows(data)[USER_ITEM_KEY].drop_duplicates()
    seen = pairs.groupby("user_id").item_id.agg(set)
    most_rated = (
        pairs.groupby("item_id")
        .size()
        .sort_values(ascending=False, kind="stable")
        .index
    )
    heldout = read_complete_rows(data, "heldout_ratings")
    heldout = heldout[
        (heldout.rating >= 2)
        & heldout.user_id.isin(seen.index)
        & heldout.item_id.isin(most_rated)
    ]
    relevant = heldout.groupby(["split", "user_id"]).item_id.agg(set)
    assert sorted(zip(result.split, result.user_id)) == list(relevant.index)
    baseline_hits = 0
    for split, user, n_relevant, recommended, precision in result.itertuples(
        index=False
    ):
        unseen = [item for item in most_rated if item not in seen[user]]
        assert (
            len(set(recommended) & set(unseen))
            == len(recommended)
            == min(k, len(unseen))
        )
        assert n_relevant == len(relevant[split, user])
        assert precision == len(relevant[split, user] & set(recommended)) / k
        baseline_hits += len(relevant[split, user] & set(unseen[:k]))
    assert result[f"precision_at_{k}"].sum() >= min_lift * baseline_hits / k


def open_metrics(recommended: list, truth: set, k: int) -> tuple[float, float, float]:
    """Compute precision, average precision and NDCG at k for one recommendation list."""
    hit_ranks = np.flatnonzero([item in truth for item in recommended[:k]]) + 1
    ideal_ranks = np.arange(min(len(truth), k)) + 1
    average_precision = np.sum((np.arange(len(hit_ranks)) + 1) / hit_ranks) / len(
        ideal_ranks
    )
    ndcg = np.sum(1 / np.log2(hit_ranks + 1)) / np.sum(1 / np.log2(ideal_ranks + 1))
    return len(hit_ranks) / k, average_precision, ndcg


def load_ground_truth(data: str, k: int) -> pd.Series:
    """Return the set of top-rated held-out items for each split and user."""
    heldout = read_complete_rows(data, "heldout_ratings")
    ordered = heldout.sort_values(["rating", "item_id"], ascending=[False, True])
    return ordered.groupby(["split", "user_id"]).item_id.agg(
        lambda items: set(items[:k])
    )


def check_open_lists(result: pd.DataFrame, data: str, k: int = 100) -> None:
    """Check ranking metrics, and that recommended items have a higher mean rating than the rest."""
    train = read_complete_rows(data)
    truth = load_ground_truth(data, k)
    known_users = set(train.user_id)
    catalog = set(train.item_id)
    expected_keys = [
        (split, user) for split, user in truth.index if user in known_users
    ]
    assert sorted(zip(result.split, result.user_id)) == expected_keys
    for split, user, n_truth, recommended, *metrics in result.itertuples(index=False):
        assert (
            len(set(recommended) & catalog) == len(recommended) == min(k, len(catalog))
        )
        assert n_truth == len(truth[split, user])
        np.testing.assert_allclose(
            metrics, open_metrics(recommended, truth[split, user], k)
        )
    heldout = read_complete_rows(data, "heldout_ratings").merge(result)
    is_recommended = np.array(
        [item in items for item, items in zip(heldout.item_id, heldout.recommended)]
    )
    assert (
        heldout.rating[is_recommended].mean() > heldout.rating[~is_recommended].mean()
    )


def _check_ranked(result: pd.DataFrame, costs: pd.DataFrame, k: int) -> np.ndarray:
    """Validate (query, pos, item, cost) rows and return recall at k for each query."""
    query_col, pos_col, item_col, cost_col = result.columns
    result = result.sort_values([query_col, cost_col, item_col])
    assert list(result[query_col]) == list(costs.index.repeat(k))
    assert list(result[pos_col]) == list(range(1, k + 1)) * len(costs)
    assert not result.duplicated([query_col, item_col]).any()
    item_indices = costs.columns.get_indexer(result[item_col]).reshape(-1, k)
    true_costs = np.take_along_axis(costs.to_numpy(), item_indices, axis=1)
    np.testing.assert_allclose(result[cost_col], true_costs.ravel(), atol=1e-9)
    return (true_costs <= np.sort(costs, axis=1)[:, [k - 1]] + 1e-12).mean(axis=1)


def check_approximate_lists(result: pd.DataFrame, data: str, k: int = 100) -> None:
    """Check recommendations for full length, exact scores, and sufficient mean and per-user recall."""
    scores = read_stored_vectors(data, "user") @ read_stored_vectors(data, "item").T
    recall = _check_ranked(
        result.assign(score=-result.score), -scores, min(k, scores.shape[1])
    )
    assert recall.mean() >= 0.9
    assert np.mean(recall >= 0.5) >= 0.99


def check_approximate_neighbors(result: pd.DataFrame, data: str, k: int = 91) -> None:
    """Check neighbor lists for full length, exact distances, and a mean recall of at least 0.9."""
    items = read_stored_vectors(data, "item")
    distances = pairwise_distances(standardize_vectors(items.to_numpy()))
    costs = pd.DataFrame(distances, items.index, items.index)
    assert _check_ranked(result, costs, min(k, len(items) - 1)).mean() >= 0.9


def _calibrate_affinities(sq_distances: np.ndarray, perplexity: float) -> np.ndarray:
    low, high = -60.0, 60.0
    for _ in range(70):
        mid = (low + high) / 2
        weights = np.exp(-np.exp(mid) * (sq_distances - sq_distances.min()))
        weights /= weights.sum()
        entropy = -np.sum(weights[weights > 0] * np.log(weights[weights > 0]))
        low, high = (mid, high) if entropy > np.log(perplexity) else (low, mid)
    return weights


def check_affinities(result: pd.DataFrame, data: str, perplexity: float = 30) -> None:
    """Check the affinity graph's edges and weights against a dense reference computation."""
    items = read_stored_vectors(data, "item")
    distances = pairwise_distances(standardize_vectors(items.to_numpy()))
    conditional_probs = np.zeros(distances.shape)
    is_edge = np.zeros(distances.shape, bool)
    for row, row_distances in enumerate(distances):
        nearest = row_distances.argsort(kind="stable")[
            : min(len(row_distances) - 1, int(3 * perplexity + 1))
        ]
        conditional_probs[row, nearest] = _calibrate_affinities(
            row_distances[nearest] ** 2, perplexity
        )
        is_edge[row, nearest] = True
    rows, columns = np.nonzero(is_edge | is_edge.T)
    result = result.sort_values(["item_id", "neighbor_id"])
    assert list(result.item_id) == list(items.index[rows])
    assert list(result.neighbor_id) == list(items.index[columns])
    expected = (conditional_probs + conditional_probs.T)[rows, columns] / (
        2 * len(items)
    )
    np.testing.assert_allclose(result.affinity, expected, rtol=1e-7, atol=1e-15)


def check_pca_map(result: pd.DataFrame) -> None:
    """Check that ``x`` and ``y`` are the PCA projection of the standardized ``features``."""
    z = standardize_vectors(get_ids_and_vectors(result, "item_id")[1])
    embedding = result.sort_values("item_id")[["x", "y"]]
    np.testing.assert_allclose(embedding, z @ principal_axes(z)[0].T, atol=1e-8)


def check_tsne_map(result: pd.DataFrame, min_lift: float) -> None:
    """Check that the embedding's neighbor preservation exceeds ``min_lift`` times that of PCA."""
    z = standardize_vectors(get_ids_and_vectors(result, "item_id")[1])
    embedding = result.sort_values("item_id")[["x", "y"]].to_numpy()
    assert np.isfinite(embedding).all()
    assert neighbor_preservation(z, embedding) > min_lift * neighbor_preservation(
        z, z @ principal_axes(z)[0].T
    )


def check_cold_start(result: pd.DataFrame, data: str, max_ratio: float = 0.85) -> float:
    """Check that cold-start items get vectors beating the mean-vector baseline; return the error ratio."""
    stored_factors = read_stored_vectors(data, "item")
    catalog = set(load(data, "movies").item_id)
    heldout_ids = sorted(
        item
        for item in catalog & set(stored_factors.index)
        if reference_uniform_hash("cold", item) < 0.2
    )
    train_ids = sorted(catalog & set(stored_factors.index) - set(heldout_ids))
    ids, vectors = get_ids_and_vectors(result, "item_id")
    assert list(ids) == sorted(catalog - set(train_ids))
    assert sorted(result.item_id[result.is_hidden]) == heldout_ids
    assert np.isfinite(vectors).all()
    true_vectors = stored_factors.loc[heldout_ids].to_numpy()
    squared_error = np.sum(
        (pd.DataFrame(vectors, ids).loc[heldout_ids].to_numpy() - true_vectors) ** 2
    )
    error_ratio = squared_error / np.sum(
        (stored_factors.loc[train_ids].mean().to_numpy() - true_vectors) ** 2
    )
    assert error_ratio <= max_ratio
    return error_ratio


def check_user_clusters(result: pd.DataFrame, data: str, k: int = 10) -> None:
    """Check that clusters are non-empty and compact, with correct centroid distances and top genres."""
    users = read_stored_vectors(data, "user")
    result = result.set_index("user_id").loc[users.index]
    assert set(result.cluster_id) == set(range(min(k, len(users.drop_duplicates()))))
    assert result.cluster_id.groupby(users.apply(tuple, axis=1)).nunique().eq(1).all()
    centroids = users.groupby(result.cluster_id).mean().to_numpy()
    distances = np.linalg.norm(users.to_numpy()[:, None] - centroids, axis=2)
    assigned_distances = distances[np.arange(len(users)), result.cluster_id]
    np.testing.assert_allclose(result.centre_dist, assigned_distances, atol=1e-9)
    assert np.mean(assigned_distances <= distances.min(axis=1)) >= 0.95

    movies = load(data, "movies")
    genres = movies.assign(genre=movies.genres.str.lower().str.split("|")).explode(
        "genre"
    )
    genres = genres.assign(genre=genres.genre.str.strip(" ")).query("genre != ''")
    genre_ratings = read_complete_rows(data).merge(
        genres[["item_id", "genre"]].drop_duplicates()
    )
    for _, members in result.groupby("cluster_id"):
        top_genres = genre_ratings.genre[
            genre_ratings.user_id.isin(members.index)
        ].mode()
        assert set(members.top_genre) == {min(top_genres, default=None)}


def check_k_core(
    result: pd.DataFrame, data: str, support_threshold: int = 50
) -> pd.DataFrame:
    """Check k-core membership against iterative pruning and return the ratings in the core."""
    ratings, previous_count = read_complete_rows(data, "ratings"), None
    while len(ratings) != previous_count:
        previous_count = len(ratings)
        for key in USER_ITEM_KEY:
            ratings = ratings[
                ratings.groupby(key).rating.transform("size") > support_threshold
            ]
    expected = {
        (side, *member)
        for side in ("user", "item")
        for member in ratings[f"{side}_id"].value_counts().items()
    }
    assert sorted(result.itertuples(index=False, name=None)) == sorted(expected)
    return ratings


def check_quantiles(result: pd.DataFrame, data: str) -> None:
    """Check that each quantile is an observed support with a rank error of at most 0.5 percentage points."""
    ratings = load(data, "ratings")
    assert len(result.drop_duplicates(["side", "pct"])) == len(result) == 12
    for side, percentile, support in result.itertuples(index=False):
        supports = ratings.groupby(f"{side}_id").rating.count()
        assert support in set(supports)
        assert 100 * np.mean(supports <= support) >= percentile - 0.5
        assert 100 * np.mean(supports < support) <= percentile + 0.5


def check_shape_estimate(result: pd.DataFrame, data: str) -> None:
    """Check that the row count is exact and the approximate distinct counts are within 5%."""
    ratings = read_complete_rows(data, "ratings")
    ((n_rows, *estimates, density),) = result.itertuples(index=False)
    exact_counts = [
        ratings.user_id.nunique(),
        ratings.item_id.nunique(),
        len(ratings.drop_duplicates(USER_ITEM_KEY)),
    ]
    assert n_rows == len(ratings)
    assert all(
        abs(estimate - exact) <= max(2, 0.05 * exact)
        for estimate, exact in zip(estimates, exact_counts)
    )
    assert density == estimates[2] / (estimates[0] * estimates[1])
