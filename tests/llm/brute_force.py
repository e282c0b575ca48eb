"""Brute-force reference implementations of the corpus operators for small inputs, and synthetic text generators."""

import math
import random
import re
from collections import Counter, defaultdict
from fractions import Fraction
from itertools import combinations, groupby

import numpy as np

from emberlab.storage import materialize
from tests.brute_force import connected_components as connected
from tests.brute_force import create_df

WORD_PATTERN = re.compile(r"[^\x20\x09-\x0D]+")
BENCHMARK_WORD_PATTERN = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def documents(spark, rows):
    return materialize(create_df(spark, rows, "doc_id long, text string"))


def generate_text(seed, n_words, syllables="ka lo mi tu re sa no vi é ñu"):
    """Generate a text of `n_words` synthetic words built from random syllables."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(syllables.split(), k=rng.randint(2, 4)))
        for _ in range(n_words)
    )


def perturb_text(text, seed, n_replacements):
    rng, words = random.Random(seed), text.split(" ")
    for index in rng.sample(range(len(words)), n_replacements):
        words[index] = f"x{rng.randrange(10**6)}"
    return " ".join(words)


def ascii_lower(text):
    return (text or "").encode().lower().decode()


def shingles(sequence, shingle_size):
    starts = range(max(len(sequence) - shingle_size + 1, 1)) if sequence else ()
    return {tuple(sequence[start : start + shingle_size]) for start in starts}


def components(sets, threshold):
    """Map each key to the smallest key in its connected component, linking sets with Jaccard similarity >= `threshold`."""
    min_similarity = Fraction(str(threshold))
    inverted_index = defaultdict(list)
    for key, members in sets.items():
        for member in members:
            inverted_index[member].append(key)
    overlaps = Counter(
        pair for keys in inverted_index.values() for pair in combinations(keys, 2)
    )
    edges = [
        (a, b)
        for (a, b), overlap in overlaps.items()
        if overlap >= min_similarity * (len(sets[a]) + len(sets[b]) - overlap)
    ]
    return {key: key for key in sets} | connected(edges)


def find_near_duplicates(texts, shingle_size, threshold):
    shingle_sets = {
        doc_id: shingles(WORD_PATTERN.findall(ascii_lower(text)), shingle_size)
        for doc_id, text in texts.items()
    }
    canonical_ids = components(shingle_sets, threshold)
    return {
        doc_id: (len(shingle_sets[doc_id]), canonical_id, canonical_id == doc_id)
        for doc_id, canonical_id in canonical_ids.items()
    }


def deduplicate_lines(texts, shingle_size=7, threshold=0.8):
    lines = {
        (doc_id, line_no): line
        for doc_id, text in texts.items()
        for line_no, line in enumerate((text or "").split("\n"))
    }
    canonical_keys = components(
        {
            key: shingles(line.strip(" \t\v\f\r").lower(), shingle_size)
            for key, line in lines.items()
        },
        threshold,
    )
    retained_lines = defaultdict(list)
    for key, line in lines.items():
        retained_lines[key[0]] += [line] * (canonical_keys[key] == key)
    return {
        doc_id: text and "\n".join(retained_lines[doc_id])
        for doc_id, text in texts.items()
    }


def mask_to_spans(mask):
    runs = [
        list(indices)
        for is_set, indices in groupby(range(len(mask)), mask.__getitem__)
        if is_set
    ]
    return [(indices[0], indices[-1] + 1) for indices in runs]


def deduplicate_passages(texts, window_size):
    """Remove previously seen byte windows and return each document's removed spans and remaining bytes."""
    seen, results = set(), {}
    for doc_id in sorted(texts):
        data = (texts[doc_id] or "").encode()
        duplicate_mask = bytearray(len(data))
        for start in range(len(data) - window_size + 1):
            if (window := data[start : start + window_size]) in seen:
                duplicate_mask[start : start + window_size] = b"\1" * window_size
            seen.add(window)
        retained_bytes = bytes(
            byte
            for byte, is_duplicate in zip(data, duplicate_mask, strict=True)
            if not is_duplicate
        )
        results[doc_id] = mask_to_spans(duplicate_mask), retained_bytes
    return results


def find_contamination(texts, benchmark_items, ngram_size=10):
    """Return each document's word count, contaminated spans and matching benchmark item ids."""
    ngram_index, results = defaultdict(set), {}
    for item_id, text in benchmark_items:
        for ngram in shingles(
            BENCHMARK_WORD_PATTERN.findall(ascii_lower(text)), ngram_size
        ):
            ngram_index[ngram].add(item_id)
    lengths = {len(ngram) for ngram in ngram_index}
    for doc_id, text in texts.items():
        words = tuple(BENCHMARK_WORD_PATTERN.findall(ascii_lower(text)))
        match_mask = [False] * len(words)
        matched_ids = set()
        for length in lengths:
            for start in range(len(words) - length + 1):
                if item_ids := ngram_index.get(words[start : start + length]):
                    match_mask[start : start + length] = [True] * length
                    matched_ids |= item_ids
        results[doc_id] = (
            len(words),
            mask_to_spans(match_mask),
            sorted(map(str, matched_ids - {None})),
        )
    return results


def compute_base_counts(text):
    text = text or ""
    words = WORD_PATTERN.findall(text)
    lines = [line for line in text.split("\n") if WORD_PATTERN.search(line)]
    trigrams = [tuple(words[start : start + 3]) for start in range(len(words) - 2)]
    counts = Counter(trigrams)
    repeated_positions = {
        start + offset
        for start, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for offset in range(3)
    }
    n_symbols = len(re.findall("[#*$%&|<>]", text))
    failed = len(words) < 50 or 2 * len(repeated_positions) > len(words)
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
        failed,
    )


def allocate_source_budgets(sizes, weights, budget_share, max_copies):
    """Allocate the budget by weight, repeatedly capping sources over their limit and redistributing the remainder."""
    budget, capped = budget_share * sum(sizes.values()), {}
    caps = {source: max_copies * size for source, size in sizes.items()}
    while uncapped := [source for source in sizes if source not in capped]:
        budget_per_weight = (budget - sum(capped.values())) / sum(
            weights[source] for source in uncapped
        )
        newly_capped = {
            source: caps[source]
            for source in uncapped
            if budget_per_weight * weights[source] > caps[source]
        }
        if not newly_capped:
            return capped | {
                source: budget_per_weight * weights[source] for source in uncapped
            }
        capped |= newly_capped
    return capped


def pack_sequence_lengths(lengths, capacity):
    """Bin-pack chunks one at a time and return the chunk lengths in each sequence."""
    remaining = sorted(lengths, reverse=True)
    sequences = []
    while remaining and 3 * remaining[0] > capacity:
        sequences.append([remaining.pop(0)])
        candidates = [
            length
            for length in remaining
            if capacity / 3 < length <= capacity - sequences[-1][0]
        ]
        if candidates:
            sequences[-1].append(candidates[0])
            remaining.remove(candidates[0])
    for length in remaining:
        if not any(sum(sequence) + length <= capacity for sequence in sequences):
            sequences.append([])
        max(
            (sequence for sequence in sequences if sum(sequence) + length <= capacity),
            key=sum,
        ).append(length)
    return sorted(sequences)


def build_prefix_trie(turns, branches=()):
    """Build a prefix trie from fully expanded conversations.

    Return one tuple per node: smallest conversation id, depth, the parent's smallest conversation id, conversation
    count, child count, leaf count, characters saved, and the ids of the conversations that end at the node.
    """
    original = defaultdict(list)
    normalized_turns = [
        (conv_id, turn is not None, turn, role or "", text or "")
        for conv_id, turn, role, text in turns
    ]
    for conv_id, _, _, role, text in sorted(
        row for row in normalized_turns if row[0] is not None
    ):
        original[conv_id].append((role, text))
    expanded = dict(original)
    expanded.update(
        {
            conv_id: original[base_id][:prefix_length]
            + original[conv_id][prefix_length:]
            for conv_id, base_id, prefix_length in branches
        }
    )
    conv_ids_by_node = defaultdict(list)
    for conv_id, path in sorted(expanded.items()):
        for depth in range(len(path) + 1):
            conv_ids_by_node[tuple(path[:depth])].append(conv_id)
    child_counts = Counter(node[:-1] for node in conv_ids_by_node if node)
    leaf_counts = Counter()
    saved_chars = Counter()
    for node, conv_ids in conv_ids_by_node.items():
        for depth in range(len(node) + 1):
            leaf_counts[node[:depth]] += not child_counts[node]
            saved_chars[node[:depth]] += (
                (len(conv_ids) - 1) * len(node[-1][1]) if node else 0
            )
    return [
        (
            conv_ids[0],
            len(node),
            conv_ids_by_node[node[:-1]][0] if node else None,
            len(conv_ids),
            child_counts[node],
            leaf_counts[node],
        )
        + (
            saved_chars[node],
            [conv_id for conv_id in conv_ids if len(expanded[conv_id]) == len(node)],
        )
        for node, conv_ids in conv_ids_by_node.items()
    ]


def mine_hard_negatives(vectors, is_anchor, max_positives=5, max_negatives=3):
    """Find hard negatives by scanning each anchor-positive pair's score range separately, using exact Python integers."""
    quantized = {
        vec_id: (label, [math.floor(256 * value) for value in vector])
        for vec_id, vector, label in vectors
        if None not in (vec_id, vector, label)
        and all(value is not None and math.isfinite(value) for value in vector)
    }
    triplets = []
    for anchor in filter(is_anchor, quantized):
        anchor_label, anchor_vector = quantized[anchor]
        scores = {
            vec_id: sum(a * b for a, b in zip(anchor_vector, vector))
            for vec_id, (_, vector) in quantized.items()
        }
        ranked = sorted(
            quantized.keys() - {anchor}, key=lambda vec_id: (-scores[vec_id], vec_id)
        )
        for positive in [
            vec_id for vec_id in ranked if quantized[vec_id][0] == anchor_label
        ][:max_positives]:
            low, high = 50 * scores[positive], 95 * scores[positive]
            candidates = [
                vec_id
                for vec_id in ranked
                if quantized[vec_id][0] != anchor_label
                and low <= 100 * scores[vec_id] <= high
            ]
            for rank, negative in enumerate(candidates[:max_negatives], 1):
                triplets.append(
                    (
                        anchor,
                        positive,
                        rank,
                        negative,
                        scores[positive],
                        scores[negative],
                    )
                )
    return sorted(triplets)


def compute_all_counts(text):
    words = WORD_PATTERN.findall(text)
    base_columns = "n_words word_chars n_symbols n_dup_lines n_repeat_words".split()
    char_patterns = {
        "capitals": "[A-Z]",
        "digits": "[0-9]",
        "exclamations": "[!?]",
        "stops": "[.]",
        "commas": "[,;:]",
    }
    return {
        **dict(zip(base_columns, compute_base_counts(text))),
        **{
            f"n_{name}": len(re.findall(pattern, text))
            for name, pattern in char_patterns.items()
        },
        "n_letters": sum(char.isalpha() or not char.isascii() for char in text),
        "n_distinct_words": len(set(words)),
        "n_stutters": sum(
            word == next_word for word, next_word in zip(words, words[1:])
        ),
        "n_lines": sum(bool(WORD_PATTERN.search(line)) for line in text.split("\n")),
    }


def chain_marginals(scores, transitions):
    """Compute per-word marginals for one linear chain with the forward-backward algorithm."""
    forward = [scores[:, 0]]
    backward = [np.zeros(len(scores))]
    for emissions in scores.T[1:]:
        forward.append(
            np.logaddexp.reduce(forward[-1][:, None] + transitions, axis=0) + emissions
        )
    for emissions in scores.T[:0:-1]:
        backward.append(
            np.logaddexp.reduce(transitions + emissions + backward[-1], axis=1)
        )
    return np.exp(np.array(forward) + backward[::-1] - np.logaddexp.reduce(forward[-1]))


def noisy_or(text, bias, word_weights, stem_weights):
    """Return the toxicity probability of each sentence containing a word, and the probability that any is toxic."""
    probabilities = []
    for words in filter(
        None,
        (
            re.findall(r"[^\W\d_]+", sentence)
            for sentence in re.split("[.!?\n]", text.lower())
        ),
    ):
        stems = [
            word[:length]
            for word in words
            for length in range(3, min(len(word), 8) + 1)
        ]
        weights = [word_weights.get(word, 0) for word in words] + [
            stem_weights.get(stem, 0) for stem in stems
        ]
        probabilities.append(1 / (1 + math.exp(-bias - sum(weights))))
    return probabilities, 1 - math.prod(
        1 - probability for probability in probabilities
    )
