import pytest

from kinfold import Catalogue, InvalidCall, Relation, Seed
from kinfold.plans.relations import CATALOGUE_SCHEMA
from kinfold.plans.routes import Routes


def relations(*pairs):
    return [
        Relation(p, ("k",), c, ("k",), relation_id)
        for relation_id, (p, c) in enumerate(pairs, start=1)
    ]


def test_catalogue_rows_get_first_matching_status(frame, chain):
    relations_df = frame(
        CATALOGUE_SCHEMA,
        (2, "customers", "customerid", "orders", "customerid", 1),
        (1, "CUSTOMERS", "CustomerId", "Orders", "CUSTOMERID", None),
        (3, "orders", None, "nowhere", "orderid", 1),
        (4, "vouchers", "orderid", "orders", "orderid", 1),
        (5, "customers", "name", "orders", "orderid", 1),
        (6, "customers", "customerid", "customers", "customernumber", 1),
        (7, "orders ", "orderid", "details", "orderid", 1),
        (8, "customers", "name", "details", "product", 1),
    )
    catalogue = Catalogue.load(relations_df, chain)
    assert [relation.relation_id for relation in catalogue.relations] == [1, 2, 8]
    statuses = {
        2: "repeat",
        3: "incomplete",
        4: "unknown",
        5: "unknown",
        6: "self",
        7: "unknown",
    }
    assert dict(catalogue.skipped) == statuses
    assert {"nowhere", "vouchers", "details"} < set(catalogue.named_tables)
    assert (8, "unknown") in Catalogue.load(
        relations_df, chain, key_types=["bigint"]
    ).skipped


def test_composite_keys_are_declared_as_arrays(frame, chain):
    relations_df = frame(
        CATALOGUE_SCHEMA.replace("columnname string", "columnname array<string>"),
        (1, "customers", ["CustomerId", "name"], "details", ["orderid", "product"], 1),
        (2, "customers", ["customerid", "name"], "details", ["orderid"], 1),
    )
    catalogue = Catalogue.load(relations_df, chain)
    assert [r.parent_columns for r in catalogue.relations] == [("customerid", "name")]
    assert catalogue.skipped == [(2, "unknown")]


def test_shortest_routes_prefer_fewer_hops_then_lower_relation_id():
    diamond = relations("ab", "ac", "bd", "cd", "de", "ae", "xa")
    shortest = Routes.from_master(diamond, "a", "shortest")
    assert [r.relation_id for r in shortest.relations] == [1, 2, 3, 6]
    assert shortest.hops == {"a": 0, "b": 1, "c": 1, "e": 1, "d": 2}
    assert [r.relation_id for r in Routes.from_master(diamond, "a").relations] == [
        1,
        2,
        3,
        4,
        5,
        6,
    ]


def test_routes_group_tables_by_topological_level():
    routes = Routes.from_master(relations("ab", "bc", "ac", "ad", "ca", "bb"), "a")
    assert routes.parents_first() == [["a"], ["b", "d"], ["c"]]
    assert routes.children_first() == [["c", "d"], ["b"], ["a"]]
    assert list(routes.leading_to("b").hops) == ["a", "b"]
    assert not routes.circular()


def test_tables_in_a_cycle_share_a_level():
    routes = Routes.from_master(relations("ab", "bc", "cb", "cd"), "a")
    assert routes.parents_first() == [["a"], ["b", "c"], ["d"]]
    assert [r.relation_id for r in routes.circular()] == [2, 3]


@pytest.mark.parametrize(
    "path",
    [
        [Relation.on("orders", "details", "orderid")],
        [Relation.on("customers", "orders", "nothing")],
        [Relation.on("customers", "nowhere", "customerid")],
        [Relation.on("customers", "details", ("customerid", "product"))],
        [Relation.on("customers", "orders", "customerid")] * 2,
    ],
)
def test_rejects_invalid_path(chain, path):
    with pytest.raises(InvalidCall):
        Routes.along(chain, "customers", path)


@pytest.mark.parametrize(
    "call",
    [
        ("nowhere", "customerid", "1"),
        ("customers", "nothing", "1"),
        ("customers", "customernumber", "181 OR 1=1"),
        ("customers", "customernumber", "181.5"),
        ("customers", "customernumber", None),
        ("customers", "address", "x"),
        ("orders", "total", "9.991"),
        ("orders", "placed", "soon"),
    ],
)
def test_rejects_invalid_seed(chain, call):
    with pytest.raises(InvalidCall):
        Seed.equals(chain, *call)
