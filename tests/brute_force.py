"""Brute-force reference implementations of the library's algorithms, and assertion helpers."""

import json
import math
import re
from collections import Counter

import numpy as np
import pandas as pd

from emberlab.functions.text import STOP_WORDS


def create_df(spark, rows, schema):
    return spark.createDataFrame(list(rows), schema)


def collect_sorted_rows(df, *columns):
    selected = df.select(*columns) if columns else df
    return sorted(
        map(tuple, selected.collect()),
        key=lambda row: [(value is None, value) for value in row],
    )


def assert_same_rows(actual: pd.DataFrame, expected, tolerance=1e-9):
    """Assert equality within `tolerance`, ignoring row order. `expected` is a DataFrame or rows in column order."""
    if not isinstance(expected, pd.DataFrame):
        expected = pd.DataFrame(list(expected), columns=actual.columns)
    assert list(actual.columns) == list(expected.columns)
    assert len(actual) == len(expected)
    if actual.empty:
        return
    scalar_columns = [
        name for name in actual if not isinstance(actual[name].iloc[0], np.ndarray)
    ]
    sort_columns = sorted(
        scalar_columns, key=lambda name: actual[name].dtype.kind == "f"
    )
    left, right = (
        pdf.sort_values(sort_columns).reset_index(drop=True)
        for pdf in (actual, expected)
    )
    pd.testing.assert_frame_equal(
        left[scalar_columns],
        right[scalar_columns],
        check_dtype=False,
        rtol=tolerance,
        atol=tolerance,
    )
    for name in actual.columns.difference(scalar_columns):
        assert list(map(len, left[name])) == list(map(len, right[name]))
        values = np.concatenate(left[name])
        expected_values = np.concatenate(right[name])
        assert (
            np.allclose(values, expected_values, atol=tolerance)
            if values.dtype.kind == "f"
            else (values == expected_values).all()
        )


def lines(directory):
    return [
        line
        for file in sorted(directory.glob("[pf]*"))
        for line in file.read_text().splitlines()
    ]


def report(directory, name):
    return pd.DataFrame(map(json.loads, lines(directory / "reports" / name)))


def tokens(text, stop_words=STOP_WORDS):
    return [
        word
        for word in re.split("[^a-z0-9_]", (text or "").lower())
        if len(word) > 2 and word not in stop_words
    ]


def fit_idf(documents, min_df):
    doc_freqs = Counter(word for words in documents for word in set(words))
    return {
        word: math.log((len(documents) + 1) / (freq + 1))
        for word, freq in sorted(doc_freqs.items())
        if freq >= min_df
    }


def tfidf(words, idf, log_tf=True):
    counts = Counter(word for word in words if word in idf)
    weights = {
        word: (1 + math.log(tf) if log_tf else tf) * idf[word]
        for word, tf in counts.items()
    }
    norm = math.hypot(*weights.values()) or 1.0
    return {word: weight / norm for word, weight in weights.items()}


def tfidf_matrix(documents, idf, log_tf=True):
    vocabulary = {word: index for index, word in enumerate(idf)}
    matrix = np.zeros((len(documents), len(idf)))
    for row, words in zip(matrix, documents):
        for word, weight in tfidf(words, idf, log_tf).items():
            row[vocabulary[word]] = weight
    return matrix


def normalize_rows(matrix):
    norms = np.linalg.norm(matrix, axis=1, keepdims=True)
    return matrix / np.where(norms > 1e-12, norms, np.inf)


def singular_directions(matrix, count):
    eigenvalues, eigenvectors = np.linalg.eigh(matrix.T @ matrix)
    return eigenvectors[:, eigenvalues > 1e-10 * eigenvalues.max()][:, ::-1][:, :count]


def rank_by_score(scores: dict, count=None):
    """Return (name, rank, score) tuples ordered by descending rounded score, breaking ties by name."""
    ranked_names = sorted(scores, key=lambda name: (-round(scores[name], 9), name))[
        :count
    ]
    return [(name, rank, scores[name]) for rank, name in enumerate(ranked_names, 1)]


def build_bm25_scorer(term_counts: dict, top_k=10):
    """Given per-document term counts, return a function that maps query words to the top documents by BM25 score."""
    doc_freqs = Counter(word for tf in term_counts.values() for word in tf)
    lengths = {doc_id: tf.total() for doc_id, tf in term_counts.items()}
    mean_length = np.mean(list(lengths.values()))

    def search(words):
        scores = Counter()
        for word in words:
            idf = math.log(
                1 + (len(term_counts) - doc_freqs[word] + 0.5) / (doc_freqs[word] + 0.5)
            )
            for doc_id, tf in (
                (doc_id, counts[word])
                for doc_id, counts in term_counts.items()
                if word in counts
            ):
                scores[doc_id] += (
                    idf
                    * 2.2
                    * tf
                    / (tf + 1.2 * (0.25 + 0.75 * lengths[doc_id] / mean_length))
                )
        return rank_by_score(scores, top_k)

    return search


def auc(labels, scores):
    is_positive = np.asarray(labels, bool)
    ranks = pd.Series(np.asarray(scores)).rank().to_numpy()
    n_positive = is_positive.sum()
    return (
        (ranks[is_positive].sum() - n_positive * (n_positive + 1) / 2)
        / n_positive
        / (len(is_positive) - n_positive)
    )


def dcg(grades, k=30):
    return sum(
        (2**grade - 1) / math.log2(rank + 1)
        for rank, grade in enumerate(list(grades)[:k], 1)
    )


def connected_components(links):
    """Map each node in the edge list `links` to the smallest node in its connected component."""
    neighbours, component_ids = {}, {}
    for src, dst in links:
        neighbours.setdefault(src, []).append(dst)
        neighbours.setdefault(dst, []).append(src)
    for start in sorted(neighbours):
        frontier = [start]
        while frontier:
            node = frontier.pop()
            if node not in component_ids:
                component_ids[node] = start
                frontier += neighbours[node]
    return component_ids


def average_linkage(ids, vectors):
    """Return (left, right, height, size) for each average-linkage merge. `ids` must be in ascending order."""
    distance_sums = np.array(
        [((vectors - vector) ** 2).sum(axis=1) for vector in vectors]
    )
    ids, sizes, merges = list(ids), np.ones(len(ids)), []
    np.fill_diagonal(distance_sums, np.inf)
    mean_distances = distance_sums.copy()
    for _ in ids[1:]:
        left, right = sorted(divmod(mean_distances.argmin(), len(ids)))
        sizes[left] += sizes[right]
        merges.append(
            (ids[left], ids[right], mean_distances[left, right], int(sizes[left]))
        )
        distance_sums[left] = distance_sums[:, left] = (
            distance_sums[left] + distance_sums[right]
        )
        distance_sums[right] = distance_sums[:, right] = mean_distances[right] = (
            mean_distances[:, right]
        ) = np.inf
        mean_distances[left] = mean_distances[:, left] = (
            distance_sums[left] / sizes / sizes[left]
        )
    return merges


def assert_valid_dbscan(ids, points, roles, clusters, radius, min_points):
    ids, roles, clusters = (
        np.asarray(ids),
        np.asarray(roles),
        np.asarray(clusters, float),
    )

    def get_neighbour_mask(row):
        return np.sqrt(((points - points[row]) ** 2).sum(axis=1)) <= radius

    is_core = np.array(
        [get_neighbour_mask(row).sum() >= min_points for row in range(len(ids))]
    )
    assert ((roles == "core") == is_core).all()
    unvisited = is_core.copy()
    for start in np.argsort(ids):
        frontier = [start] if unvisited[start] else []
        while frontier:
            reached = np.flatnonzero(get_neighbour_mask(frontier.pop()) & unvisited)
            assert (clusters[reached] == ids[start]).all()
            unvisited[reached] = False
            frontier += list(reached)
    for row in np.flatnonzero(~is_core):
        reachable = clusters[get_neighbour_mask(row) & is_core]
        assert roles[row] == ("border" if len(reachable) else "noise")
        assert clusters[row] in reachable if len(reachable) else np.isnan(clusters[row])


def fit_best_first_tree(columns: dict, target, max_leaves, min_leaf_rows=1):
    """Grow a regression tree by repeatedly applying the best split across all leaves.

    Return two dicts keyed by node path: the row masks and the (feature name, threshold, gain) splits.
    """

    def squared_error(mask):
        return ((target[mask] - target[mask].mean()) ** 2).sum()

    def iter_candidate_splits(path):
        mask = node_masks[path]
        for name, values in columns.items():
            for threshold in np.unique(values[mask]):
                left = mask & (values <= threshold)
                right = mask & (values > threshold)
                if min(left.sum(), right.sum()) >= min_leaf_rows:
                    gain = (
                        squared_error(mask) - squared_error(left) - squared_error(right)
                    )
                    yield -round(gain, 6), path, name, threshold, gain

    node_masks = {"T": np.ones(len(target), bool)}
    splits = {}
    best_by_leaf = {"T": min(iter_candidate_splits("T"), default=(0,))}
    while len(best_by_leaf) < max_leaves and min(best_by_leaf.values())[0] < 0:
        _, path, name, threshold, gain = best_by_leaf.pop(
            min(best_by_leaf, key=best_by_leaf.get)
        )
        splits[path] = name, threshold, gain
        for child, split_mask in (
            (path + "L", columns[name] <= threshold),
            (path + "R", columns[name] > threshold),
        ):
            node_masks[child] = node_masks[path] & split_mask
            best_by_leaf[child] = min(iter_candidate_splits(child), default=(0,))
    return node_masks, splits


def splits_by_path(tree, node=0, path="T"):
    """Map the path of each internal node of a fitted tree to its split feature."""
    if tree.left[node] == node:
        return {}
    left, right = (
        splits_by_path(tree, tree.left[node] + offset, path + direction)
        for offset, direction in enumerate("LR")
    )
    return {path: tree.feature[node], **left, **right}


def pairwise_derivatives(queries, grades, scores):
    """Compute the gradient and diagonal Hessian of the ranking loss, one pair at a time."""
    gradient, hessian = np.zeros((2, len(scores)))
    for better, worse in np.argwhere(
        (queries[:, None] == queries) & (grades[:, None] > grades)
    ):
        weight = 2.0 ** grades[better] - 2.0 ** grades[worse]
        inversion_prob = 1 / (1 + math.exp(scores[better] - scores[worse]))
        gradient[[better, worse]] += -weight * inversion_prob, weight * inversion_prob
        hessian[[better, worse]] += weight * inversion_prob * (1 - inversion_prob)
    return np.array([gradient, hessian])


def mean_ndcg(ranked: pd.DataFrame, query_key, k=30):
    """Return the mean NDCG@k over queries with at least one relevant row. Rows must already be in rank order."""
    grade_lists = [
        list(grades)
        for _, grades in ranked.groupby(query_key, dropna=False).relevance
        if grades.any()
    ]
    return np.mean(
        [
            dcg(grades, k) / dcg(sorted(grades, reverse=True), k)
            for grades in grade_lists
        ]
    )


def fit_reference_tree(features, gradient, hessian, depth, settings):
    def soft_threshold_negative_gradient(mask):
        return -np.sign(gradient[mask].sum()) * max(
            abs(gradient[mask].sum()) - settings.l1, 0
        )

    def score(mask):
        return (
            soft_threshold_negative_gradient(mask) ** 2 / (hessian[mask].sum() + 1) / 2
        )

    all_rows = np.ones(len(features), bool)
    candidate_splits = [
        features[:, index] <= threshold
        for index in range(features.shape[1])
        for threshold in np.unique(features[:, index])
    ]
    valid_splits = [
        left
        for left in candidate_splits
        if min(hessian[left].sum(), hessian[~left].sum()) >= 1
    ]
    left = max(
        valid_splits,
        key=lambda mask: round(score(mask) + score(~mask), 9),
        default=None,
    )
    predictions = np.full(
        len(features), soft_threshold_negative_gradient(all_rows) / (hessian.sum() + 1)
    )
    if (
        depth
        and left is not None
        and score(left) + score(~left) > score(all_rows) + settings.min_gain
    ):
        for mask in (left, ~left):
            predictions[mask] = fit_reference_tree(
                features[mask], gradient[mask], hessian[mask], depth - 1, settings
            )
    return predictions
