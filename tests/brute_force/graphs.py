"""Brute-force reference implementations of name similarity, product matching and price leader scores."""

from collections import Counter, defaultdict
from itertools import combinations, pairwise, permutations

from tests.brute_force.values import as_object, loads, round_to_cents, as_exact_type


def similar_product_names(tables, threshold=0.8):
    tokenized_names = sorted(
        (row["id"], frozenset(row["name"].lower().split()))
        for row in tables["products"]
    )
    for (id_a, tokens_a), (id_b, tokens_b) in combinations(tokenized_names, 2):
        if (
            tokens_a
            and (similarity := len(tokens_a & tokens_b) / len(tokens_a | tokens_b))
            >= threshold
        ):
            yield dict(product_id_a=id_a, product_id_b=id_b, similarity=similarity)


def connected_components(node_groups):
    """Map each node to its connected component by merging overlapping node groups."""
    components = {}
    for group in node_groups:
        merged = set(group).union(*(components.get(node, ()) for node in group))
        components |= dict.fromkeys(merged, merged)
    return components


def product_match_groups(tables):
    product_ids_by_code = defaultdict(list)
    for product in tables["products"]:
        for code_type in ("barcode", "sku_original"):
            code = (
                as_exact_type(
                    as_object(loads(product["attributes"])).get(code_type), str
                )
                or ""
            )
            if code.strip("0 "):
                product_ids_by_code[code_type, code].append(product["id"])
    groups = connected_components(
        [
            *product_ids_by_code.values(),
            *([product["id"]] for product in tables["products"]),
        ]
    )
    return [
        dict(product_id=node, group_id=min(group), group_size=len(group))
        for node, group in groups.items()
    ]


def pagerank(nodes, weights):
    out_weights = Counter()
    for (source, _), weight in weights.items():
        out_weights[source] += weight

    def transition_probability(source, target):
        return (
            weights.get((source, target), 0) / out_weights[source]
            if out_weights[source]
            else 1 / len(nodes)
        )

    scores = {node: 1 / len(nodes) for node in nodes}
    for _ in range(250):
        scores = {
            target: 0.15 / len(nodes)
            + 0.85
            * sum(
                scores[source] * transition_probability(source, target)
                for source in nodes
            )
            for target in nodes
        }
    return scores


def price_leader_scores(tables):
    competitor_ids = [row["id"] for row in tables["competitors"]]
    price_series = defaultdict(list)
    price_drops = defaultdict(set)
    for row in tables["price_history"]:
        if row["scraped_at"] and row["competitor_id"] in competitor_ids:
            price_series[row["product_id"], row["competitor_id"]].append(
                (row["scraped_at"], float(row["price"]))
            )
    for (product_id, competitor_id), observations in price_series.items():
        for (_, old_price), (scraped_at, new_price) in pairwise(sorted(observations)):
            if (
                old_price
                and round_to_cents((new_price - old_price) / old_price * 100) <= -5
            ):
                price_drops[product_id].add((competitor_id, scraped_at.date()))
    follow_counts = Counter(
        (follower, leader)
        for events in price_drops.values()
        for (leader, leader_date), (follower, follower_date) in permutations(events, 2)
        if leader != follower and 1 <= (follower_date - leader_date).days <= 3
    )
    for competitor_id, score in pagerank(competitor_ids, follow_counts).items():
        yield dict(
            competitor_id=competitor_id,
            times_followed=sum(
                count
                for (_, leader), count in follow_counts.items()
                if leader == competitor_id
            ),
            times_following=sum(
                count
                for (follower, _), count in follow_counts.items()
                if follower == competitor_id
            ),
            leader_score=score,
        )


def article_price_comparison(tables):
    group_by_product = {
        row["product_id"]: row["group_id"] for row in product_match_groups(tables)
    }
    valid_rows = (
        row
        for row in tables["price_history"]
        if row["scraped_at"] and row["product_id"] in group_by_product
    )
    sorted_rows = sorted(valid_rows, key=lambda row: (row["scraped_at"], row["id"]))
    offers_by_group = defaultdict(lambda: defaultdict(list))
    for (product_id, competitor_id), row in {
        (row["product_id"], row["competitor_id"]): row for row in sorted_rows
    }.items():
        if row["in_stock"] and row["price"] > 0:
            offers_by_group[group_by_product[product_id]][competitor_id].append(
                (row["price"], product_id, row["scraped_at"])
            )
    for group_id, offers_by_competitor in offers_by_group.items():
        ranked_prices = sorted(
            {min(offers)[0] for offers in offers_by_competitor.values()}
        )
        for competitor_id, offers in offers_by_competitor.items():
            price, product_id, scraped_at = min(offers)
            offer = dict(
                group_id=group_id,
                competitor_id=competitor_id,
                product_id=product_id,
                price=price,
                scraped_at=scraped_at,
            )
            rank = ranked_prices.index(price) + 1
            premium_pct = float((price - ranked_prices[0]) / ranked_prices[0] * 100)
            yield offer | dict(
                offer_count=len(offers),
                best_price=ranked_prices[0],
                price_rank=rank,
                premium_pct=premium_pct,
            )


EXPECTED = {
    query.__name__: query
    for query in (
        similar_product_names,
        product_match_groups,
        price_leader_scores,
        article_price_comparison,
    )
}
