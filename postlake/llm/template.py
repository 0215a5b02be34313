"""A small template language for chat formats, compiled to Python closures.

    {% for m in messages %}{{ m.role }}: {{ m.text | trim }}{% endfor %}

Statements: `for x in name`, `if`, `elif`, `else`, and `generation`, which marks what the model
learns to write. Expressions: strings, whole numbers, names, fields (`m.text`), `+`, `==`, `!=`,
`not`, `and`, `or` and filters (`| trim`). Inside a loop, `loop.first` and `loop.index` are known.
There are no calls, no attributes of Python objects and no imports: a template reads the fields
of the dictionaries that it is given and applies the filters that it was compiled with.

Compilation parses the template into a syntax tree, folds constant expressions, conditions and
neighbouring texts, and turns each node into a closure. Rendering is lazy: it consumes messages one
by one and yields (text, learned) pieces, so a conversation of any length takes little memory.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass

Piece = tuple[str, bool]
Filters = dict[str, Callable[[str], str]]

_PARTS = re.compile(r"(\{\{.*?\}\}|\{%.*?%\})", re.DOTALL)
_TOKENS = re.compile(r"""\s*(?:(?P<text>'[^']*'|"[^"]*")|(?P<number>\d+)|(?P<name>[A-Za-z_]\w*)|(?P<mark>==|!=|[+|.()]))""")


class TemplateError(ValueError):
    """The template is not well-formed, or uses a name that it may not use."""


@dataclass(frozen=True)
class Constant:
    value: object


@dataclass(frozen=True)
class Variable:
    name: str
    field: str | None


@dataclass(frozen=True)
class Operation:
    """A filter or operator applied to operands."""

    name: str
    operands: tuple


@dataclass(frozen=True)
class Output:
    value: object


@dataclass(frozen=True)
class Loop:
    name: str
    over: str
    body: tuple


@dataclass(frozen=True)
class Choice:
    """The first branch whose condition holds."""

    branches: tuple[tuple[object, tuple], ...]


@dataclass(frozen=True)
class Generation:
    body: tuple


OPERATORS: dict[str, Callable] = {
    "+": lambda a, b: a + b if isinstance(a, int) and isinstance(b, int) else f"{a}{b}",
    "==": lambda a, b: a == b,
    "!=": lambda a, b: a != b,
    "and": lambda a, b: a and b,
    "or": lambda a, b: a or b,
    "not": lambda a: not a,
}
_LEVELS = (("or",), ("and",), ("==", "!="), ("+",))


class _Expression:
    """Recursive descent over the tokens of one expression."""

    def __init__(self, source: str, filters: Filters):
        self.tokens, self.filters, at = [], filters, 0
        source = source.strip()
        while at < len(source):
            found = _TOKENS.match(source, at)
            if not found:
                raise TemplateError(f"cannot read {source[at:]!r}")
            self.tokens.append((found.lastgroup, found[found.lastgroup]))
            at = found.end()

    def take(self, *values: str) -> str | None:
        if self.tokens and self.tokens[0][0] != "text" and self.tokens[0][1] in values:
            return self.tokens.pop(0)[1]
        return None

    def whole(self):
        tree = self.level(0)
        if self.tokens:
            raise TemplateError(f"unexpected {self.tokens[0][1]!r}")
        return tree

    def level(self, depth: int):
        if depth == len(_LEVELS):
            return self.filtered()
        tree = self.level(depth + 1)
        while name := self.take(*_LEVELS[depth]):
            tree = Operation(name, (tree, self.level(depth + 1)))
        return tree

    def filtered(self):
        if self.take("not"):
            return Operation("not", (self.filtered(),))
        tree = self.atom()
        while self.take("|"):
            name = self.tokens.pop(0)[1] if self.tokens else ""
            if name not in self.filters:
                raise TemplateError(f"unknown filter {name!r}")
            tree = Operation(name, (tree,))
        return tree

    def atom(self):
        if self.take("("):
            tree = self.level(0)
            if not self.take(")"):
                raise TemplateError("missing )")
            return tree
        kind, value = self.tokens.pop(0) if self.tokens else ("end", "")
        if kind == "text":
            return Constant(value[1:-1])
        if kind == "number":
            return Constant(int(value))
        if kind != "name":
            raise TemplateError(f"expected a value before {value!r}")
        field = None
        if self.take("."):
            kind, field = self.tokens.pop(0) if self.tokens else ("end", "")
            if kind != "name" or field.startswith("_"):
                raise TemplateError(f"not a field: {field!r}")
        return Variable(value, field)


def parse(source: str, filters: Filters) -> tuple:
    """The syntax tree of a template."""
    parts = [part for part in _PARTS.split(source) if part]

    def block(*ends: str) -> tuple[tuple, str]:
        nodes = []
        while parts:
            part = parts.pop(0)
            if part.startswith("{{"):
                nodes.append(Output(_Expression(part[2:-2], filters).whole()))
            elif part.startswith("{%"):
                statement = part[2:-2].strip()
                word, _, rest = statement.partition(" ")
                if word in ends:
                    return tuple(nodes), statement
                nodes.append(statement_of(word, rest))
            else:
                nodes.append(Output(Constant(part)))
        if ends:
            raise TemplateError(f"missing {ends[-1]}")
        return tuple(nodes), ""

    def statement_of(word: str, rest: str):
        if word == "for" and (found := re.fullmatch(r"(\w+)\s+in\s+(\w+)", rest.strip())):
            return Loop(found[1], found[2], block("endfor")[0])
        if word == "generation":
            return Generation(block("endgeneration")[0])
        if word == "if":
            branches, condition = [], _Expression(rest, filters).whole()
            while True:
                body, end = block("elif", "else", "endif")
                branches.append((condition, body))
                if end == "endif":
                    return Choice(tuple(branches))
                condition = Constant(True) if end == "else" else _Expression(end[4:], filters).whole()
        raise TemplateError(f"unknown statement {word!r}")

    return block()[0]


def fold(nodes: tuple, filters: Filters) -> tuple:
    """The tree with constant expressions computed, decided branches chosen and neighbouring texts joined."""

    def value(tree):
        if not isinstance(tree, Operation):
            return tree
        operands = tuple(value(o) for o in tree.operands)
        if all(isinstance(o, Constant) for o in operands):
            return Constant((OPERATORS | filters)[tree.name](*(o.value for o in operands)))
        return Operation(tree.name, operands)

    folded: list = []
    for node in nodes:
        found: tuple = (node,)
        if isinstance(node, Output):
            tree = value(node.value)
            found = (Output(Constant(str(tree.value)) if isinstance(tree, Constant) else tree),)
        elif isinstance(node, Loop):
            found = (Loop(node.name, node.over, fold(node.body, filters)),)
        elif isinstance(node, Generation):
            found = (Generation(fold(node.body, filters)),)
        elif isinstance(node, Choice):
            open_branches = []
            for condition, body in node.branches:
                condition = value(condition)
                if isinstance(condition, Constant) and not condition.value:
                    continue
                open_branches.append((condition, fold(body, filters)))
                if isinstance(condition, Constant):
                    break
            decided = open_branches and isinstance(open_branches[0][0], Constant)
            found = open_branches[0][1] if decided else (Choice(tuple(open_branches)),) if open_branches else ()
        for each in found:
            texts = [isinstance(n, Output) and isinstance(n.value, Constant) for n in (folded[-1] if folded else None, each)]
            if all(texts):
                folded[-1] = Output(Constant(folded[-1].value.value + each.value.value))
            else:
                folded.append(each)
    return tuple(folded)


def _value_closure(tree, filters: Filters) -> Callable[[dict], object]:
    if isinstance(tree, Constant):
        return lambda scope: tree.value
    if isinstance(tree, Variable):
        if tree.field is None:
            return lambda scope: scope[tree.name]
        return lambda scope: scope[tree.name][tree.field]
    operands = [_value_closure(o, filters) for o in tree.operands]
    if tree.name in ("and", "or"):
        left, right = operands
        return (lambda scope: left(scope) and right(scope)) if tree.name == "and" else (lambda scope: left(scope) or right(scope))
    apply = (OPERATORS | filters)[tree.name]
    return lambda scope: apply(*(o(scope) for o in operands))


def _body_closure(nodes: tuple, filters: Filters, learned: bool) -> Callable[[dict], Iterator[Piece]]:
    steps = [_node_closure(node, filters, learned) for node in nodes]

    def body(scope: dict) -> Iterator[Piece]:
        for step in steps:
            yield from step(scope)

    return body


def _node_closure(node, filters: Filters, learned: bool) -> Callable[[dict], Iterator[Piece]]:
    if isinstance(node, Output):
        value = _value_closure(node.value, filters)
        return lambda scope: iter(((str(value(scope)), learned),))
    if isinstance(node, Generation):
        return _body_closure(node.body, filters, True)
    if isinstance(node, Loop):
        inner = _body_closure(node.body, filters, learned)

        def loop(scope: dict) -> Iterator[Piece]:
            for index, item in enumerate(scope[node.over], 1):
                yield from inner(scope | {node.name: item, "loop": {"index": index, "first": index == 1}})

        return loop
    branches = [(_value_closure(condition, filters), _body_closure(body, filters, learned))
                for condition, body in node.branches]

    def choice(scope: dict) -> Iterator[Piece]:
        for holds, body in branches:
            if holds(scope):
                yield from body(scope)
                return

    return choice


def compile_template(source: str, filters: Filters | None = None) -> Callable[[dict], Iterator[Piece]]:
    """A function from a dictionary of values to pieces (text, learned)."""
    filters = {"trim": str.strip, "upper": str.upper, "lower": str.lower} | (filters or {})
    return _body_closure(fold(parse(source, filters), filters), filters, False)
