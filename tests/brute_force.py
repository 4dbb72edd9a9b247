"""Brute-force reference implementations for small inputs, written for clarity rather than speed."""

from __future__ import annotations

import itertools
from collections import Counter, defaultdict, deque


def group_by_key(pairs) -> defaultdict:
    groups = defaultdict(list)
    for key, value in pairs:
        groups[key].append(value)
    return groups


def deduplicate_requests(requests) -> list:
    """Return the earliest request for each (person, item) pair, sorted by ``seq``."""
    return sorted(
        {
            (row.person_id, row.item_id): row for row in sorted(requests, reverse=True)
        }.values()
    )


def requesters(requests) -> defaultdict:
    return group_by_key(
        (row.item_id, row.person_id) for row in deduplicate_requests(requests)
    )


def allocate_quick_rule(requests, cap=3, policy="anchored") -> list:
    """Return the requests granted by the quick rule."""
    degree = Counter(row.person_id for row in requests)
    queues = group_by_key((row.item_id, row) for row in sorted(requests))
    wins_by_person = defaultdict(list)
    for queue in queues.values():
        if policy == "anchored":
            lower_degree_rows = [
                row
                for row in queue
                if degree[row.person_id] < degree[queue[0].person_id]
            ]
            winner = (lower_degree_rows or queue[:1])[-1].person_id
        else:
            winner = min(queue, key=lambda row: degree[row.person_id]).person_id
        wins_by_person[winner].append(
            next(row for row in queue if row.person_id == winner)
        )
    capped_wins = (
        sorted(rows, key=lambda row: (len(queues[row.item_id]), -row.seq))[:cap]
        for rows in wins_by_person.values()
    )
    return sorted(itertools.chain.from_iterable(capped_wins))


def get_buyers_by_item(granted_requests) -> dict:
    return {row.item_id: row.person_id for row in granted_requests}


def allocate_first_come(requests, cap=3) -> list:
    sales, purchase_counts = {}, Counter()
    for row in sorted(requests):
        if row.item_id not in sales and purchase_counts[row.person_id] < cap:
            sales[row.item_id] = (row.item_id, row.person_id, row.seq)
            purchase_counts[row.person_id] += 1
    return sorted(sales.values())


def allocate_with_reoffers(requests, cap=3) -> list:
    degree = Counter(r.person_id for r in requests)
    demand = Counter(r.item_id for r in requests)
    ranked_requests = group_by_key(
        (r.item_id, r)
        for r in sorted(
            deduplicate_requests(requests), key=lambda r: degree[r.person_id]
        )
    )
    offer_counts = Counter()
    accepted = defaultdict(list)
    unmatched_items = list(ranked_requests)
    while unmatched_items:
        item = unmatched_items.pop()
        if offer_counts[item] < len(ranked_requests[item]):
            row = ranked_requests[item][offer_counts[item]]
            offer_counts[item] += 1
            accepted[row.person_id] = sorted(
                [*accepted[row.person_id], row],
                key=lambda r: (demand[r.item_id], -r.seq),
            )
            if len(accepted[row.person_id]) > cap:
                unmatched_items.append(accepted[row.person_id].pop().item_id)
    return sorted(
        (r.item_id, r.person_id, r.seq, offer_counts[r.item_id])
        for rows in accepted.values()
        for r in rows
    )


def allocate_and_refill(requests, cap=3) -> list:
    demand = Counter(row.item_id for row in requests)
    requesters_by_item = requesters(requests)
    sales = {
        row.item_id: (row.person_id, 0) for row in allocate_quick_rule(requests, cap)
    }
    for round_no in itertools.count(1):
        purchase_counts, offers = Counter(
            person for person, _ in sales.values()
        ), defaultdict(list)
        for item in requesters_by_item.keys() - sales.keys():
            count, person = min(
                (purchase_counts[person], person) for person in requesters_by_item[item]
            )
            if count < cap:
                offers[person].append((demand[item], item))
        if not offers:
            return sorted((item, *sale) for item, sale in sales.items())
        for person, items in offers.items():
            sales.update(
                {
                    item: (person, round_no)
                    for _, item in sorted(items)[: cap - purchase_counts[person]]
                }
            )


def peel(requests, cap=3) -> list:
    unsold, sales = dict(requesters(requests)), []
    for round_no in itertools.count(1):
        degree = Counter(itertools.chain.from_iterable(unsold.values()))
        candidates = {
            item: [p for p in persons if degree[p] <= cap]
            for item, persons in unsold.items()
        }
        if not any(candidates.values()):
            return sorted(sales + [(item, None, None) for item in unsold])
        sales += [
            (item, min(persons), round_no)
            for item, persons in candidates.items()
            if persons
        ]
        unsold = {
            item: persons for item, persons in unsold.items() if not candidates[item]
        }


def find_shortest_augmenting_path(
    item, sales, requesters_by_item, cap=3
) -> dict | None:
    """Return the fewest assignments that sell ``item`` while keeping all sold items sold, or None if impossible."""
    items_by_buyer = group_by_key(
        (person, sold_item) for sold_item, person in sales.items()
    )
    queue, visited = deque([(item, {})]), set()
    while queue:
        current_item, assignments = queue.popleft()
        for person in requesters_by_item[current_item]:
            if len(items_by_buyer[person]) < cap:
                return {**assignments, current_item: person}
            if person not in visited:
                visited.add(person)
                queue.extend(
                    (next_item, {**assignments, current_item: person})
                    for next_item in items_by_buyer[person]
                )
    return None


def compute_max_sales(requests, cap=3) -> int:
    sales = {}
    requesters_by_item = requesters(requests)
    for item in requesters_by_item:
        sales.update(
            find_shortest_augmenting_path(item, sales, requesters_by_item, cap) or {}
        )
    return len(sales)


def compute_max_flow(pairs, units: dict, caps: dict) -> int:
    """Return the maximum flow over distinct (person, item) pairs. Units default to 1 and caps to 3."""
    residual = defaultdict(Counter)
    for person, item in pairs:
        residual["source"]["item", item], residual["person", person]["sink"] = (
            units.get(item, 1),
            caps.get(person, 3),
        )
        residual["item", item]["person", person] = 1

    def augment(node, visited) -> bool:
        visited.add(node)
        for neighbor in +residual[node]:
            if neighbor == "sink" or (
                neighbor not in visited and augment(neighbor, visited)
            ):
                residual[node][neighbor] -= 1
                residual[neighbor][node] += 1
                return True
        return False

    return next(flow for flow in itertools.count() if not augment("source", set()))


def compute_optimum_with_draft(requests, draft: set, cap=3) -> tuple[int, int]:
    """Maximize items sold, then draft pairs retained, by exhaustive search of each component. Return both counts."""
    totals = []
    for component in find_components(requests):
        best_by_state = {(): (0, 0)}
        for item, persons in requesters(component).items():
            for (buyers, (sold, retained)), person in itertools.product(
                list(best_by_state.items()), persons
            ):
                if buyers.count(person) < cap:
                    state = tuple(sorted((*buyers, person)))
                    best_by_state[state] = max(
                        best_by_state.get(state, (0, 0)),
                        (sold + 1, retained + ((person, item) in draft)),
                    )
        totals.append(max(best_by_state.values()))
    return sum(sold for sold, _ in totals), sum(retained for _, retained in totals)


def find_components(requests) -> list[list]:
    """Group requests by connected component of the person-item graph, using union-find."""
    parent = {}

    def find(node):
        while parent.setdefault(node, node) != node:
            parent[node] = node = parent[parent[node]]
        return node

    for row in requests:
        parent[find(("person", row.person_id))] = find(("item", row.item_id))
    return list(
        group_by_key((find(("item", row.item_id)), row) for row in requests).values()
    )
