"""Brute-force Python reference implementations used to verify the distributed algorithms."""

from __future__ import annotations

from collections import Counter, defaultdict
from itertools import combinations, permutations


def group_by_key(pairs) -> dict:
    groups = defaultdict(list)
    for key, value in pairs:
        groups[key].append(value)
    return groups


def baskets_of(entries) -> list[set]:
    return [set(items) for items in group_by_key(entries).values()]


def components(nodes, edges) -> list[tuple]:
    component_by_node = {node: {node} for node in nodes}
    for a, b in edges:
        merged = component_by_node[a] | component_by_node[b]
        component_by_node.update(dict.fromkeys(merged, merged))
    return [
        (node, min(component_by_node[node]), len(component_by_node[node]))
        for node in nodes
    ]


def blocked(claims) -> list[int]:
    claimed_keys, blocked_ids = set(), []
    for claimant_id, keys in sorted(group_by_key(claims).items()):
        if claimed_keys & set(keys):
            blocked_ids.append(claimant_id)
        else:
            claimed_keys |= set(keys)
    return blocked_ids


def pairs(baskets, min_support) -> list[tuple]:
    counts = Counter(
        pair for basket in baskets for pair in combinations(sorted(basket), 2)
    )
    return [(*pair, count) for pair, count in counts.items() if count >= min_support]


def item_sets(baskets, min_support) -> dict[tuple, int]:
    baskets_by_item = group_by_key(
        (item, basket_id) for basket_id, basket in enumerate(baskets) for item in basket
    )
    frequent_item_baskets = {
        item: set(ids)
        for item, ids in baskets_by_item.items()
        if len(ids) >= min_support
    }
    support_counts = {}

    def extend_itemset(items, basket_ids):
        for item in frequent_item_baskets:
            if (
                item > items[-1]
                and len(common_ids := basket_ids & frequent_item_baskets[item])
                >= min_support
            ):
                support_counts[(*items, item)] = len(common_ids)
                extend_itemset((*items, item), common_ids)

    for item, ids in frequent_item_baskets.items():
        extend_itemset((item,), ids)
    return support_counts


def page_rank(baskets, iterations=10, damping=0.85) -> list[tuple]:
    weights = defaultdict(Counter)
    for basket in baskets:
        for item, neighbor in permutations(basket, 2):
            weights[item][neighbor] += 1
    weighted_degrees = {item: neighbors.total() for item, neighbors in weights.items()}
    scores = {item: 1 / len(weights) for item in weights}
    for _ in range(iterations):
        contributions = {
            item: scores[item] / weighted_degrees[item] for item in weights
        }
        incoming = {
            item: sum(
                contributions[neighbor] * weight
                for neighbor, weight in weights[item].items()
            )
            for item in weights
        }
        scores = {
            item: (1 - damping) / len(weights) + damping * total
            for item, total in incoming.items()
        }
    return [(item, len(weights[item]), score) for item, score in scores.items()]
