"""Plain-Python reference implementations of the graph algorithms, used to validate the Spark jobs."""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator
from itertools import combinations, groupby, islice, product

from tests.support import Edge


def ids(edges: Iterable[Edge]) -> set[int]:
    return {account for edge in edges for account in edge}


def followees(edges: Iterable[Edge]) -> dict[int, set[int]]:
    adjacency = defaultdict(set)
    for src, dst in edges:
        if src != dst:
            adjacency[src].add(dst)
    return adjacency


def followers(edges: Iterable[Edge]) -> dict[int, set[int]]:
    return followees((dst, src) for src, dst in edges)


def neighbours(edges: list[Edge]) -> dict[int, set[int]]:
    return followees(edges + [(dst, src) for src, dst in edges])


def bfs_distances(adjacency: dict[int, set[int]], source: int) -> dict[int, int]:
    """Return the hop count from ``source`` to each reachable account, in BFS order."""
    distances, queue = {source: 0}, [source]
    for account in queue:
        for neighbour in adjacency.get(account, set()):
            if neighbour not in distances:
                distances[neighbour] = distances[account] + 1
                queue.append(neighbour)
    return distances


def triangle_sums(edges: list[Edge]) -> dict[str, int]:
    edge_counts, sums = Counter(edges), Counter()
    for a, b, c in product(ids(edges), repeat=3):
        walks = edge_counts[a, b] * edge_counts[b, c] * edge_counts[c, a]
        sums.update(
            walks=walks,
            no_return=walks * (a != c),
            set_lookup=edge_counts[a, b] * (walks > 0),
        )
    return sums


def pagerank_iterations(
    edges: list[Edge], alpha: float = 0.15
) -> Iterator[dict[int, float]]:
    """Yield the initial uniform ranks, then the ranks after each iteration."""
    accounts = ids(edges)
    out_degree = Counter(src for src, _ in edges)
    ranks = dict.fromkeys(accounts, 1 / len(accounts))
    while True:
        yield ranks
        dangling_mass = sum(
            rank for account, rank in ranks.items() if not out_degree[account]
        )
        next_ranks = dict.fromkeys(
            accounts, (alpha + (1 - alpha) * dangling_mass) / len(accounts)
        )
        for src, dst in edges:
            next_ranks[dst] += (1 - alpha) * ranks[src] / out_degree[src]
        ranks = next_ranks


def components(edges: list[Edge], strong: bool) -> list[tuple[int, int, int]]:
    forward, backward = (
        (followees(edges), followers(edges)) if strong else (neighbours(edges),) * 2
    )
    rows = {}
    for account in sorted(ids(edges)):
        if account not in rows:
            members = (
                bfs_distances(forward, account).keys()
                & bfs_distances(backward, account).keys()
            )
            rows.update({member: (member, account, len(members)) for member in members})
    return sorted(rows.values())


def nearest_targets(edges: list[Edge], targets: list[tuple[str, int]]) -> list[tuple]:
    nearest, backward = {}, followers(edges)
    for topic, target in targets:
        for account, hops in bfs_distances(backward, target).items():
            nearest[topic, account] = min(
                nearest.get((topic, account), (hops, target)), (hops, target)
            )
    return sorted((*key, *value) for key, value in nearest.items())


def chain_ends(links: list[Edge]) -> dict[int, tuple]:
    targets = defaultdict(set)
    for src, dst in links:
        if src != 0:
            targets[src].add(dst)
    successor = {
        page: min(outlinks) for page, outlinks in targets.items() if len(outlinks) == 1
    }
    ends = {}
    for page in successor:
        current, hops = page, 0
        while current in successor and hops <= len(successor):
            current, hops = successor[current], hops + 1
        end_type = (
            "sink" if current == 0 else "fork" if current in targets else "dead_end"
        )
        ends[page] = (
            (None, None, "loop") if current in successor else (current, hops, end_type)
        )
    return ends


def core_numbers(edges: list[Edge]) -> dict[int, int]:
    remaining, cores, k = neighbours(edges), {}, 0
    while remaining:
        account = min(remaining, key=lambda candidate: len(remaining[candidate]))
        cores[account] = k = max(k, len(remaining[account]))
        for neighbour in remaining.pop(account):
            remaining[neighbour].remove(account)
    return cores


def truss_numbers(edges: list[Edge]) -> list[tuple[int, int, int, int]]:
    remaining = {(min(edge), max(edge)) for edge in edges if edge[0] != edge[1]}
    full_adjacency, truss, rows = neighbours(list(remaining)), 2, []
    while remaining:
        adjacency = neighbours(list(remaining))
        pruned = {
            (low, high)
            for low, high in remaining
            if len(adjacency[low] & adjacency[high]) <= truss - 2
        }
        rows += [
            (low, high, len(full_adjacency[low] & full_adjacency[high]), truss)
            for low, high in pruned
        ]
        remaining -= pruned
        truss += not pruned
    return sorted(rows)


def modularity(edges: list[Edge], community: dict[int, int]) -> float:
    volumes, internal_degree = Counter(), 0
    for account, adjacent in neighbours(edges).items():
        volumes[community[account]] += len(adjacent)
        internal_degree += sum(
            community[neighbour] == community[account] for neighbour in adjacent
        )
    return internal_degree / volumes.total() - sum(
        (volume / volumes.total()) ** 2 for volume in volumes.values()
    )


def betweenness(edges: list[Edge]) -> dict[int, float]:
    forward, centrality, reachable_pairs = followees(edges), Counter(), 0
    for source in list(forward):
        distances, path_counts, dependency = (
            bfs_distances(forward, source),
            Counter({source: 1}),
            Counter(),
        )
        dag_edges = [
            (a, b)
            for a in distances
            for b in forward.get(a, ())
            if distances[b] == distances[a] + 1
        ]
        for a, b in dag_edges:
            path_counts[b] += path_counts[a]
        for a, b in reversed(dag_edges):
            dependency[a] += path_counts[a] / path_counts[b] * (1 + dependency[b])
        del dependency[source]
        centrality.update(dependency)
        reachable_pairs += len(distances) - 1
    return {
        account: centrality[account] / reachable_pairs for account in neighbours(edges)
    }


def count_two_hop_paths(edges: list[Edge]) -> Counter[Edge]:
    forward = followees(edges)
    return Counter(
        (a, c) for a in list(forward) for b in forward[a] for c in forward[b] if a != c
    )


def follow_suggestions(edges: list[Edge], k: int) -> list[tuple]:
    path_counts = count_two_hop_paths(edges)
    existing_edges = set(edges)
    ranked = sorted(
        (src, -count, dst)
        for (src, dst), count in path_counts.items()
        if (src, dst) not in existing_edges
    )
    return [
        (src, rank, dst, -neg_count)
        for src, candidates in groupby(ranked, key=lambda candidate: candidate[0])
        for rank, (_, neg_count, dst) in enumerate(islice(candidates, k), start=1)
    ]


def two_hop_audiences(edges: list[Edge]) -> list[tuple]:
    backward = followers(edges)
    return sorted(
        (
            account,
            len(one_hop),
            len(
                one_hop.union(*(backward.get(follower, ()) for follower in one_hop))
                - {account}
            ),
        )
        for account, one_hop in backward.items()
    )


def overlaps(sets: dict[int, set[int]]) -> Iterator[tuple[int, int, int, float]]:
    """Yield ``(lower id, higher id, intersection size, Jaccard index)`` for each pair of sets."""
    for low, high in combinations(sorted(sets), 2):
        n_common = len(sets[low] & sets[high])
        yield low, high, n_common, n_common / (
            len(sets[low]) + len(sets[high]) - n_common
        )


def similar_accounts(edges: list[Edge], k: int, min_common: int) -> list[tuple]:
    candidates_by_account = defaultdict(list)
    for low, high, n_common, jaccard in overlaps(followers(edges)):
        if n_common >= min_common:
            candidates_by_account[low].append((-jaccard, high, n_common))
            candidates_by_account[high].append((-jaccard, low, n_common))
    return sorted(
        (account, rank, candidate, n_common, -neg_jaccard)
        for account, candidates in candidates_by_account.items()
        for rank, (neg_jaccard, candidate, n_common) in enumerate(
            sorted(candidates)[:k], start=1
        )
    )
