"""Chat formatting: repair each conversation's role sequence at minimum cost, then render it with a template.

A finite automaton defines the allowed role transitions. A turn can start a message, be merged into the
previous message or be relabelled, and empty messages can be inserted. Dynamic programming over the
automaton's states finds the minimum-cost edits that make the conversation valid.

A conversation too large for one task is split into parts. Each part is reduced to a matrix of minimum
costs between states, the same algorithm picks the boundary states from those matrices, and the parts are
then repaired independently. The total cost equals that of repairing the unsplit conversation.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from postsift.llm.frames import empty_if_null, with_exclusive_prefix_sum
from postsift.operators.columns import with_column_once
from postsift.operators.lookup import LookupTable

START = ""
PART_BYTES = 4 * 1024 * 1024
_TURN_BYTES = 64
_MESSAGE_TYPE = pa.struct(
    {
        "role": pa.string(),
        "first": pa.int32(),
        "turns": pa.int32(),
        "continued": pa.bool_(),
    }
)
_REPAIR_METRICS = ("n_merged", "n_relabelled", "n_inserted", "cost")
_REPAIR_PLAN_TYPE = pa.struct(
    {"messages": pa.list_(_MESSAGE_TYPE), **dict.fromkeys(_REPAIR_METRICS, pa.int64())}
)


@dataclass(frozen=True)
class TurnRules:
    """Allowed role transitions, valid final roles and the cost of each repair operation.

    Roles are trimmed and lowercased before comparison. Changing a turn's role costs ``relabel``, or
    only ``guess`` if the original role is null or unknown.
    """

    follows: Mapping[str, Sequence[str]] = field(
        default_factory=lambda: {
            START: ("system", "user"),
            "system": ("user",),
            "user": ("assistant",),
            "assistant": ("user",),
        }
    )
    final: Sequence[str] = ("assistant",)
    aliases: Mapping[str, str] = field(
        default_factory=lambda: {
            "human": "user",
            "bot": "assistant",
            "gpt": "assistant",
            "model": "assistant",
        }
    )
    merge: int = 4
    insert: int = 6
    relabel: int = 9
    guess: int = 2


@dataclass(frozen=True)
class Template:
    """A message renders as ``opening``, role, ``after_role``, turns joined by ``between_turns``, and ``closing``.

    Any ``reserved`` token in the content is escaped with a space after its first character, so that the
    content cannot inject a message.
    """

    opening: str = "<|im_start|>"
    after_role: str = "\n"
    between_turns: str = "\n\n"
    closing: str = "<|im_end|>\n"
    reserved: tuple[str, ...] = ("<|im_start|>", "<|im_end|>")


def format_chats(
    turns: DataFrame,
    rules: TurnRules = TurnRules(),
    template: Template = Template(),
    part_bytes: int = PART_BYTES,
) -> DataFrame:
    """Repair and render conversations given as rows of ``conv_id``, ``turn``, ``role`` and ``text``.

    Returns ``conv_id``, ``part``, ``n_turns``, ``n_merged``, ``n_relabelled``, ``n_inserted``, ``cost``,
    ``messages`` and ``text``. A conversation of up to ``part_bytes`` produces one row with part 0. A longer
    one produces several rows whose texts concatenate to the full rendering; a message marked ``continued``
    extends the last message of the previous part.

    Turns are ordered by ``turn``, nulls last, with ties broken by role and text. Rows are deduplicated on
    all four columns. Null text is treated as empty, rows with a null id form one conversation, other
    columns are ignored, and empty input gives an empty result. No text is dropped.
    """
    automaton = _Automaton(rules)

    @F.arrow_udf(from_arrow_type(_REPAIR_PLAN_TYPE))
    def plan_repair(
        roles: pa.Array, entry_states: pa.Array, exit_states: pa.Array
    ) -> pa.Array:
        repair_args = zip(
            roles.to_pylist(),
            entry_states.fill_null(0).to_pylist(),
            exit_states.to_pylist(),
        )
        return pa.array(
            [automaton.repair(*args) for args in repair_args], _REPAIR_PLAN_TYPE
        )

    parts = _split_conversations(turns, automaton, part_bytes)
    planned = with_column_once(
        parts, "plan", plan_repair("turns.role", "entry", "exit")
    )

    def build_message(message: Column) -> Column:
        texts = F.filter(
            F.slice("turns", message["first"] + 1, message.turns).text,
            lambda text: text != "",
        )
        content = F.array_join(texts, template.between_turns)
        return F.struct(
            message.role.alias("role"),
            content.alias("content"),
            message.continued.alias("continued"),
        )

    return planned.withColumn(
        "messages", F.transform("plan.messages", build_message)
    ).select(
        "chat.conv_id",
        "part",
        F.size("turns").cast("bigint").alias("n_turns"),
        *(f"plan.{name}" for name in _REPAIR_METRICS),
        "messages",
        _render(
            template, opens=F.col("part") == 0, closes=F.col("exit").isNull()
        ).alias("text"),
    )


def _render(template: Template, opens: Column, closes: Column) -> Column:
    def escape_token(text: Column, token: str) -> Column:
        return F.replace(text, F.lit(token), F.lit(f"{token[0]} {token[1:]}"))

    def render(message: Column, index: Column) -> Column:
        previous_closing = F.when(opens & (index == 0), "").otherwise(template.closing)
        header = F.concat(
            previous_closing,
            F.lit(template.opening),
            message.role,
            F.lit(template.after_role),
        )
        prefix = (
            F.when(~message.continued, header)
            .when(message.content != "", template.between_turns)
            .otherwise("")
        )
        return F.concat(
            prefix, reduce(escape_token, template.reserved, message.content)
        )

    return F.concat(
        F.array_join(F.transform("messages", render), ""),
        F.when(closes, template.closing).otherwise(""),
    )


def _split_conversations(
    turns: DataFrame, automaton: _Automaton, part_bytes: int
) -> DataFrame:
    """Return the sorted ``turns`` and the ``entry`` and ``exit`` boundary states per ``chat`` and ``part``."""
    sort_keys = ["unnumbered", "turn", "role", "text"]
    size = F.octet_length("text") + _TURN_BYTES
    # Wrap the id in a struct to make the join key null-safe.
    keyed = turns.select(
        F.struct("conv_id").alias("chat"),
        F.col("turn").isNull().alias("unnumbered"),
        "turn",
        "role",
        empty_if_null("text").alias("text"),
    )
    chat_sizes = keyed.groupBy("chat").agg(F.sum(size).alias("bytes"))
    long_chats = LookupTable(
        chat_sizes.where(F.col("bytes") > part_bytes).select("chat"), "chat"
    )

    def collect_turns(df: DataFrame, part: Column) -> DataFrame:
        sorted_turns = F.sort_array(F.collect_set(F.struct(*sort_keys)))
        return df.groupBy("chat", part.cast("bigint").alias("part")).agg(
            sorted_turns.alias("turns")
        )

    null_boundaries = dict.fromkeys(["entry", "exit"], F.lit(None).cast("int"))
    short_chats = collect_turns(long_chats.attach(keyed, "anti"), F.lit(0)).withColumns(
        null_boundaries
    )
    if long_chats.table.isEmpty():
        return short_chats

    @F.arrow_udf("array<double>")
    def compute_cost_matrices(roles: pa.Array) -> pa.Array:
        return pa.array(
            [automaton.costs_across(part).ravel() for part in roles.to_pylist()],
            pa.list_(pa.float64()),
        )

    def choose_boundaries(part_costs: pa.Table) -> pa.Table:
        part_costs = part_costs.sort_by("part")
        costs = part_costs["costs"].combine_chunks().flatten().to_numpy()
        states, _ = automaton.cheapest_path(
            costs.reshape(len(part_costs), len(automaton.states), -1), 0, None
        )
        boundaries = part_costs.drop_columns("costs").append_column(
            "entry", pa.array(states[:-1], pa.int32())
        )
        return boundaries.append_column(
            "exit", pa.array([*states[1:-1], None], pa.int32())
        )

    offsets = with_exclusive_prefix_sum(
        long_chats.attach(keyed, "semi").distinct(), "chat", sort_keys, size, "offset"
    )
    parts = collect_turns(offsets, F.floor(F.col("offset") / part_bytes))
    part_costs = parts.select(
        "chat", "part", compute_cost_matrices("turns.role").alias("costs")
    )
    boundaries = part_costs.groupBy("chat").applyInArrow(
        choose_boundaries, short_chats.drop("turns").schema.toNullable()
    )
    return short_chats.unionByName(parts.join(boundaries, ["chat", "part"]))


class _Automaton:
    """Turn rules as transition cost matrices. A state is the index of the last message's role; 0 is the start."""

    def __init__(self, rules: TurnRules):
        self.rules = rules
        self.states = [START, *(role for role in rules.follows if role != START)]
        self._fillers = [self._shortest_fillers(state) for state in self.states]
        self._endings = [
            (
                []
                if state in rules.final
                else min(self._ways_to_end(fillers), key=len, default=None)
            )
            for state, fillers in zip(self.states, self._fillers)
        ]
        if self._endings[0] is None:
            raise ValueError("The rules allow no conversation at all.")
        self._steps = {
            role: self._step_costs(role) for role in [None, *self.states[1:]]
        }

    def repair(
        self, roles: list[str | None], entry_state: int, exit_state: int | None
    ) -> dict:
        """Plan the minimum-cost repair between two states. An ``exit_state`` of None allows any valid ending."""
        canonical_roles = [self._known(role) for role in roles]
        states, cost = self.cheapest_path(
            [self._steps[role] for role in canonical_roles], entry_state, exit_state
        )
        messages, n_merged = [], 0

        def add_messages(
            new_roles: Sequence[str], start: int, continued: bool = False
        ) -> None:
            messages.extend(
                {"role": role, "first": start, "turns": 0, "continued": continued}
                for role in new_roles
            )

        for index, (from_state, to_state) in enumerate(zip(states, states[1:])):
            role = self.states[to_state]
            if from_state == to_state and self.rules.merge <= self._opening_cost(
                from_state, role
            ):
                n_merged += 1
                add_messages([] if messages else [role], index, continued=True)
            else:
                add_messages([*self._fillers[from_state][role], role], index)
            messages[-1]["turns"] += 1
        if exit_state is None:
            add_messages(self._endings[states[-1]], len(roles))
        n_relabelled = sum(
            role != self.states[state]
            for role, state in zip(canonical_roles, states[1:])
        )
        n_inserted = sum(not message["turns"] for message in messages)
        return {
            "messages": messages,
            **dict(
                zip(_REPAIR_METRICS, (n_merged, n_relabelled, n_inserted, int(cost)))
            ),
        }

    def cheapest_path(
        self, steps: Sequence[np.ndarray], entry_state: int, exit_state: int | None
    ) -> tuple[list[int], float]:
        """Return the minimum-cost (Viterbi) path, including both endpoints, and its cost. Ties go to the lower state."""
        costs = np.where(np.arange(len(self.states)) == entry_state, 0, math.inf)
        backpointers = []
        for step in steps:
            path_costs = costs[:, None] + step
            backpointers.append(path_costs.argmin(axis=0))
            costs = path_costs.min(axis=0)
        if exit_state is None:
            costs = costs + [self._insertion_cost(ending) for ending in self._endings]
            exit_state = int(costs.argmin())
        states = [exit_state]
        for predecessors in reversed(backpointers):
            states.append(int(predecessors[states[-1]]))
        return states[::-1], costs[exit_state]

    def costs_across(self, roles: list[str | None]) -> np.ndarray:
        """Return the minimum cost of these turns for each pair of states: the min-plus product of their matrices."""
        steps = (self._steps[self._known(role)] for role in roles)
        return reduce(lambda acc, step: (acc[:, :, None] + step).min(axis=1), steps)

    def _known(self, role: str | None) -> str | None:
        name = (role or START).strip().lower()
        name = self.rules.aliases.get(name, name)
        return name if name in self.states[1:] else None

    def _step_costs(self, observed_role: str | None) -> np.ndarray:
        costs = np.full((len(self.states), len(self.states)), math.inf)
        for to_state, role in enumerate(self.states[1:], 1):
            costs[:, to_state] = [
                self._opening_cost(from_state, role)
                for from_state in range(len(self.states))
            ]
            costs[to_state, to_state] = min(costs[to_state, to_state], self.rules.merge)
            if role != observed_role:
                costs[:, to_state] += (
                    self.rules.guess if observed_role is None else self.rules.relabel
                )
        return costs

    def _opening_cost(self, state: int, role: str) -> float:
        return self._insertion_cost(self._fillers[state].get(role))

    def _insertion_cost(self, roles: Sequence[str] | None) -> float:
        return math.inf if roles is None else self.rules.insert * len(roles)

    def _ways_to_end(self, fillers: Mapping[str, list[str]]) -> list[list[str]]:
        return [[*fillers[role], role] for role in self.rules.final if role in fillers]

    def _shortest_fillers(self, state: str) -> dict[str, list[str]]:
        """Find the fewest filler messages between ``state`` and each reachable role by breadth-first search."""
        fillers = {role: [] for role in self.rules.follows[state]}
        queue = list(fillers)
        for role in queue:
            for next_role in self.rules.follows[role]:
                if next_role not in fillers:
                    fillers[next_role] = [*fillers[role], role]
                    queue.append(next_role)
        return fillers
