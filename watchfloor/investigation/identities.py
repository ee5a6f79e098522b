"""Identity chains: the accounts one person assumed on a host via su and sudo."""

from pyspark.sql import DataFrame

from watchfloor.functions.shell import extract_sudo_su_user
from watchfloor.functions.sql import literal, named_aggregates, named
from watchfloor.normalize.silver import AUTHENTICATIONS, PROCESS_EXECUTIONS
from watchfloor.operators.lookup import LookupTable
from watchfloor.operators.reach import find_reachable_nodes
from watchfloor.operators.substrings import NameIndex
from watchfloor.storage.scratch import materialize

MAX_HOPS = 10


def build_identity_chains(
    triggers: DataFrame, silver: DataFrame, max_hops: int = MAX_HOPS
) -> DataFrame:
    """Find the users reachable from each investigation's trigger user, with distance in ``hops``.

    ``identity_chain_id`` is a hash of the member names, so the same set of accounts gets the same
    ID across investigations.
    """
    start_nodes = triggers.filter("trigger_user IS NOT NULL").selectExpr(
        "investigation_id", "hostname", "trigger_user AS user_name", "0 AS arrival"
    )
    edges = materialize(_build_identity_edges(silver, start_nodes))

    def expand_frontier(frontier: LookupTable) -> DataFrame:
        return frontier.join(edges, ["hostname", "user_name"]).selectExpr(
            "investigation_id", "hostname", "next_user AS user_name", "arrival"
        )

    members = find_reachable_nodes(
        start_nodes,
        expand_frontier,
        ["investigation_id", "hostname", "user_name"],
        max_hops,
    )
    # The ID hashes all names in sorted order, so collect each chain's distinct accounts in one row.
    return (
        members.groupBy("investigation_id")
        .agg(
            *named_aggregates(chain="sort_array(collect_list(struct(user_name, hops)))")
        )
        .selectExpr(
            "*", "sha2(array_join(chain.user_name, ','), 256) AS identity_chain_id"
        )
        .selectExpr("investigation_id", "inline(chain)", "identity_chain_id")
    )


def _build_identity_edges(silver: DataFrame, start_nodes: DataFrame) -> DataFrame:
    """Build the distinct edges from ``user_name`` to ``next_user`` on each host.

    A user has an edge to the target account of their su or sudo command, and to the user of any
    escalation event whose message mentions them.
    """
    user_events = silver.filter("user_name != ''")
    command_edges = (
        user_events.filter(f"silver_table = {literal(PROCESS_EXECUTIONS.name)}")
        .selectExpr(
            "hostname",
            "user_name",
            *named(next_user=extract_sudo_su_user("command_line")),
        )
        .filter("next_user IS NOT NULL")
    )
    escalations = user_events.filter(
        f"silver_table = {literal(AUTHENTICATIONS.name)} AND action = 'escalation'"
    ).selectExpr("hostname", "message", "user_name AS next_user")
    # Only search the messages for user names that could belong to a chain.
    candidate_users = (
        start_nodes.select("hostname", "user_name")
        .union(command_edges.select("hostname", "next_user"))
        .union(escalations.select("hostname", "next_user"))
        .distinct()
    )
    mention_edges = NameIndex(candidate_users, "user_name").join(
        escalations, "message", on=["hostname"], whole_words=True
    )
    return (
        command_edges.unionByName(mention_edges.drop("message"))
        .filter("user_name != next_user")
        .distinct()
    )
