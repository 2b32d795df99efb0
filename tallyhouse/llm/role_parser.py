"""A generalised LR (GLR) parser that finds the minimum-cost edits to make a role sequence match a grammar.

All partial parses are stored in one graph-structured stack. Stacks share their common nodes, and stacks with the same
top state share that top, which has one weighted edge to each stack beneath it. In addition to the usual shift and
reduce actions, the parser can delete a row, shift it with a different role, or insert a missing role. When two parses
reach the same top and edge, only the one with the lowest ``(cost, audit)`` is kept, so the work per row is constant.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from typing import NamedTuple

# Row status marks: valid, penalised unless deleted, and must be deleted.
SOUND, FLAWED, VOID = "+", "?", "-"

# Indices of the initial stack and the accepting stack.
START, ACCEPTED = 0, 1


class RoleGrammar(NamedTuple):
    """A grammar that defines the valid role sequences.

    ``rules`` maps each nonterminal (an uppercase letter) to its productions, and the first key is the start symbol. Any
    other character is a terminal: the initial of a role. Repetition must use left recursion. ``written`` lists the
    roles that an edit may insert or assign.
    """

    rules: Mapping[str, tuple[str, ...]]
    written: tuple[str, ...]


class EditCosts(NamedTuple):
    """The cost of each edit operation, and the penalty for keeping a truncated row."""

    rerole: int = 1
    delete: int = 2
    insert: int = 5
    truncated: int = 5


# An optional system turn followed by one or more user/assistant exchanges, or an empty conversation.
DIALOGUE_GRAMMAR = RoleGrammar(
    {"C": ("", "D"), "D": ("E", "sE", "DE"), "E": ("ua",)},
    written=("user", "assistant"),
)


class EditScript(NamedTuple):
    """A sequence of edits and its total cost.

    ``audit`` has one letter per edit (Delete, Insert, Keep or Rerole), and ``roles`` has the initial each edit shifted.
    """

    cost: int
    audit: str
    roles: str

    def then(self, cost: int, action: str, role: str) -> EditScript:
        return EditScript(self.cost + cost, self.audit + action, self.roles + role)


class StackNode(NamedTuple):
    """A parse stack as a linked list: an LR automaton state and the stack below it."""

    state: int
    below: StackNode | None


StackGraph = dict[int, dict[StackNode | None, EditScript]]


class RoleParser:
    """A grammar's LR(0) automaton, with conflicts left unresolved, and its finite set of reachable ``stacks``."""

    def __init__(
        self, grammar: RoleGrammar = DIALOGUE_GRAMMAR, costs: EditCosts = EditCosts()
    ):
        if min(costs) < 0 or not costs.insert:
            raise ValueError("No cost may be negative, and an insertion can't be free")
        self._rules = grammar.rules
        self._costs = costs
        self._written = [role[0] for role in grammar.written]
        start_symbol = next(iter(grammar.rules))
        states = [self._closure({("", start_symbol, 0)})]
        self._moves = []
        for items in states:
            symbols = sorted(
                {body[dot] for _, body, dot in items if body[dot:]},
                key=lambda sym: (sym != start_symbol, sym),
            )
            targets = {symbol: self._after(items, symbol) for symbol in symbols}
            states.extend(target for target in targets.values() if target not in states)
            self._moves.append(
                {symbol: states.index(target) for symbol, target in targets.items()}
            )
        self._reductions = [
            [(head, dot) for head, body, dot in items if head and not body[dot:]]
            for items in states
        ]
        self.stacks = [StackNode(0, None)]
        for stack in self.stacks:
            if stack.state in (node.state for node in _iter_nodes(stack.below)):
                raise ValueError("The grammar may repeat only by left recursion")
            self.stacks.extend(
                StackNode(state, stack) for state in self._moves[stack.state].values()
            )

    def parse(
        self, initials: str, marks: str, entry: int = START, is_last: bool = True
    ) -> dict[int, EditScript]:
        """Parse the rows from stack ``entry`` and return the best edit script per reachable stack, keyed by stack index.

        If ``is_last``, the rows end the conversation and must reach ``ACCEPTED``. Otherwise, trailing insertions and
        reductions are deferred to the next part.
        """
        stack = self.stacks[entry]
        graph: StackGraph = {stack.state: {stack.below: EditScript(0, "", "")}}
        for initial, mark in zip(initials, marks, strict=True):
            graph = self._read(self._grown(graph, self._written), initial, mark)
        if is_last:
            graph = self._grown(graph, self._written)
        edits_by_stack = {
            self.stacks.index(node): edits for node, edits in _iter_stacks(graph)
        }
        return {
            index: edits
            for index, edits in edits_by_stack.items()
            if index == ACCEPTED or not is_last
        }

    def neighbours(self) -> list[str]:
        """Return the pairs of adjacent role initials that the grammar allows."""
        pairs = set()
        for stack in self.stacks:
            for first, state in self._moves[stack.state].items():
                reduced = self._grown(
                    {state: {stack: EditScript(0, "", "")}}, insertable=[]
                )
                pairs.update(
                    first + second for top in reduced for second in self._moves[top]
                )
        return sorted(pair for pair in pairs if self._rules.keys().isdisjoint(pair))

    def _read(self, graph: StackGraph, initial: str, mark: str) -> StackGraph:
        """Consume one row by deleting it, keeping it or changing its role, and return the resulting graph."""
        penalty = self._costs.truncated if mark == FLAWED else 0
        shifts = {
            role: (penalty + self._costs.rerole, "R") for role in self._written
        } | {initial: (penalty, "K")}
        next_graph: StackGraph = {}
        for node, edits in _iter_stacks(graph):
            _merge_stack(next_graph, node, edits.then(self._costs.delete, "D", " "))
            for role, state in self._moves[node.state].items():
                if mark != VOID and role in shifts and role not in self._rules:
                    _merge_stack(
                        next_graph,
                        StackNode(state, node),
                        edits.then(*shifts[role], role),
                    )
        return next_graph

    def _grown(self, graph: StackGraph, insertable: list[str]) -> StackGraph:
        """Apply reductions and insertions to the graph in place until no edge improves, and return it."""
        worklist = [node for node, _ in _iter_stacks(graph)]
        for node in worklist:
            edits, transitions = graph[node.state][node.below], self._moves[node.state]
            successors = [
                (
                    StackNode(transitions[role], node),
                    edits.then(self._costs.insert, "I", role),
                )
                for role in insertable
                if role in transitions
            ]
            for head, length in self._reductions[node.state]:
                base = list(_iter_nodes(node))[length]
                successors.append(
                    (StackNode(self._moves[base.state][head], base), edits)
                )
            worklist.extend(
                target
                for target, new_edits in successors
                if _merge_stack(graph, target, new_edits)
            )
        return graph

    def _after(self, items: frozenset, symbol: str) -> frozenset:
        return self._closure(
            {
                (head, body, dot + 1)
                for head, body, dot in items
                if body[dot : dot + 1] == symbol
            }
        )

    def _closure(self, items: set) -> frozenset:
        next_symbols = {body[dot] for _, body, dot in items if body[dot:]}
        expanded = items | {
            (head, body, 0)
            for head in next_symbols
            for body in self._rules.get(head, ())
        }
        return frozenset(items) if expanded == items else self._closure(expanded)


def cheapest_route(parts: list[list[tuple[int, int, int, int]]]) -> list[int]:
    """Return the stack index at each part boundary of a conversation's minimum-cost repair, including both ends.

    Each part is a list of ``(entry, exit, cost, rank)`` transitions, where ``rank`` orders the part's audit strings.
    Comparing ranks part by part is equivalent to comparing full audits, since no audit of a part is a prefix of another.
    """
    best, backpointers = {START: (0, 0)}, []
    for transitions in parts:
        reachable = [transition for transition in transitions if transition[0] in best]
        candidates = [
            (best[entry][0] + cost, (best[entry][1], rank), entry, end)
            for entry, end, cost, rank in reachable
        ]
        best_by_exit = {
            end: (cost, rank_key, entry)
            for cost, rank_key, entry, end in sorted(candidates, reverse=True)
        }
        rank_keys = sorted({rank_key for _, rank_key, _ in best_by_exit.values()})
        best = {
            end: (cost, rank_keys.index(rank_key))
            for end, (cost, rank_key, _) in best_by_exit.items()
        }
        backpointers.append({end: entry for end, (_, _, entry) in best_by_exit.items()})
    route = [ACCEPTED]
    for entry_by_exit in reversed(backpointers):
        route.append(entry_by_exit[route[-1]])
    return route[::-1]


def _merge_stack(graph: StackGraph, node: StackNode, edits: EditScript) -> bool:
    """Add a stack to the graph unless it is present with equal or better edits. Return whether the graph changed."""
    edges = graph.setdefault(node.state, {})
    if is_better := node.below not in edges or edits < edges[node.below]:
        edges[node.below] = edits
    return is_better


def _iter_stacks(graph: StackGraph) -> Iterator[tuple[StackNode, EditScript]]:
    return (
        (StackNode(state, below), edits)
        for state, edges in graph.items()
        for below, edits in edges.items()
    )


def _iter_nodes(node: StackNode | None) -> Iterator[StackNode]:
    while node:
        yield node
        node = node.below
