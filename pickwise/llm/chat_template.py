"""A small template language for conversations, compiled to Python closures.

    {% for message in messages %}...{% endfor %}      loop.index0, loop.first, loop.last
    {% if a == 'b' %}...{% elif c %}...{% else %}...{% endif %}
    {% generation %}...{% endgeneration %}             text that a model learns to write
    {{ message.text | escape }}                        also 'text', 12, true, none, a ~ b, and, or, not, ==, !=, ( )

Templates can't call functions or reach Python attributes: a name is a value
that the caller gives, a dot reads a key of a mapping, filters come from a
fixed table. Parts without names are worked out when a template is compiled.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable, Iterator, Mapping
from dataclasses import dataclass

Scope = dict[str, object]
Piece = tuple[str, bool]
Filters = Mapping[str, Callable[[object], object]]

_TAG = re.compile(r"(\{\{.*?\}\}|\{%.*?%\})", re.S)
_TOKEN = re.compile(r"\s*(?:('(?:[^'\\]|\\.)*')|(\d+)|([A-Za-z_]\w*)|(==|!=|[~|.()]))", re.S)
_ESCAPED = {"n": "\n", "t": "\t"}


class TemplateError(ValueError):
    """The template's text breaks the rules of the language."""


@dataclass(frozen=True)
class Const:
    value: object


@dataclass(frozen=True)
class Name:
    name: str


@dataclass(frozen=True)
class Key:
    of: object
    key: str


@dataclass(frozen=True)
class Apply:
    """An operator or filter on its operands."""

    what: str
    operands: tuple


@dataclass(frozen=True)
class Output:
    value: object


@dataclass(frozen=True)
class Loop:
    name: str
    over: object
    body: tuple


@dataclass(frozen=True)
class Choice:
    test: object
    then: tuple
    other: tuple


@dataclass(frozen=True)
class Learned:
    body: tuple


def _text(value: object) -> str:
    return "" if value is None else str(value)


_OPERATORS: dict[str, Callable] = {
    "~": lambda a, b: _text(a) + _text(b),
    "==": lambda a, b: a == b,
    "!=": lambda a, b: a != b,
    "and": lambda a, b: a and b,
    "or": lambda a, b: a or b,
    "not": lambda a: not a,
}


class _Expression:
    """Reads one expression, loosest operator first."""

    LEVELS = (("or",), ("and",), ("==", "!="), ("~",))

    def __init__(self, source: str, filters: Filters):
        self.filters, self.tokens, at = filters, [], 0
        while source[at:].strip():
            found = _TOKEN.match(source, at)
            if not found:
                raise TemplateError(f"can't read {source[at:]!r}")
            self.tokens.append(found.groups())
            at = found.end()

    def peek(self) -> str | None:
        return next((t for t in self.tokens[0][2:] if t), None) if self.tokens else None

    def take(self, wanted: str) -> None:
        if self.peek() != wanted:
            raise TemplateError(f"{wanted!r} is missing")
        self.tokens.pop(0)

    def whole(self) -> object:
        node = self.read()
        if self.tokens:
            raise TemplateError(f"unexpected {self.tokens[0]}")
        return node

    def read(self, level: int = 0) -> object:
        if level == len(self.LEVELS):
            return self.unary()
        node = self.read(level + 1)
        while self.peek() in self.LEVELS[level]:
            what = self.peek()
            self.tokens.pop(0)
            node = self.fold(what, node, self.read(level + 1))
        return node

    def fold(self, what: str, *operands: object) -> object:
        if all(isinstance(x, Const) for x in operands):
            return Const((_OPERATORS.get(what) or self.filters[what])(*(x.value for x in operands)))
        return Apply(what, operands)

    def unary(self) -> object:
        if self.peek() == "not":
            self.tokens.pop(0)
            return self.fold("not", self.unary())
        node = self.primary()
        while self.peek() in (".", "|"):
            dot = self.peek() == "."
            self.tokens.pop(0)
            name = self.tokens.pop(0)[2] if self.tokens else None
            if name is None or not dot and name not in self.filters:
                raise TemplateError("a key or a known filter is missing")
            node = Key(node, name) if dot else self.fold(name, node)
        return node

    def primary(self) -> object:
        if not self.tokens:
            raise TemplateError("an expression ends too soon")
        if self.peek() == "(":
            self.take("(")
            node = self.read()
            self.take(")")
            return node
        text, number, name, sign = self.tokens.pop(0)
        if text is not None:
            return Const(re.sub(r"\\(.)", lambda m: _ESCAPED.get(m[1], m[1]), text[1:-1], flags=re.S))
        if number is not None:
            return Const(int(number))
        if name is None:
            raise TemplateError(f"unexpected {sign!r}")
        constants = {"true": True, "false": False, "none": None}
        return Const(constants[name]) if name in constants else Name(name)


def parse(source: str, filters: Filters) -> tuple:
    """The syntax tree of a template, with constant parts folded."""
    parts = _TAG.split(source)

    def block(ends: tuple[str, ...]) -> tuple[tuple, str]:
        nodes: list[object] = []
        while parts:
            part = parts.pop(0)
            if part.startswith("{{"):
                node: object = Output(_Expression(part[2:-2], filters).whole())
            elif not part.startswith("{%"):
                node = Output(Const(part))
            else:
                word, _, rest = part[2:-2].strip().partition(" ")
                if word in ends:
                    return tuple(nodes), f"{word} {rest}"
                node = statement(word, rest)
            add(nodes, node)
        if ends:
            raise TemplateError(f"{ends[-1]!r} is missing")
        return tuple(nodes), ""

    def add(nodes: list[object], node: object) -> None:
        if isinstance(node, Choice) and isinstance(node.test, Const):
            for kept in node.then if node.test.value else node.other:
                add(nodes, kept)
        elif isinstance(node, Output) and isinstance(node.value, Const):
            text = _text(node.value.value)
            if nodes and isinstance(nodes[-1], Output) and isinstance(nodes[-1].value, Const):
                text = nodes.pop().value.value + text
            if text:
                nodes.append(Output(Const(text)))
        else:
            nodes.append(node)

    def choice(test: str) -> Choice:
        then, end = block(("elif", "else", "endif"))
        other: tuple = ()
        if end.startswith("elif"):
            other = (choice(end[5:]),)
        elif end.startswith("else"):
            other, _ = block(("endif",))
        return Choice(_Expression(test, filters).whole(), then, other)

    def statement(word: str, rest: str) -> object:
        if word == "if":
            return choice(rest)
        if word == "generation":
            return Learned(block(("endgeneration",))[0])
        looped = re.fullmatch(r"([A-Za-z_]\w*)\s+in\s+(.+)", rest, re.S)
        if word == "for" and looped:
            return Loop(looped[1], _Expression(looped[2], filters).whole(), block(("endfor",))[0])
        raise TemplateError(f"unknown statement {word!r}")

    return block(())[0]


def _value(node: object, filters: Filters) -> Callable[[Scope], object]:
    if isinstance(node, Const):
        return lambda scope, value=node.value: value
    if isinstance(node, Name):
        return lambda scope, name=node.name: scope.get(name)
    if isinstance(node, Key):
        of = _value(node.of, filters)

        def key(scope: Scope) -> object:
            found = of(scope)
            return found.get(node.key) if isinstance(found, Mapping) else None

        return key
    operands = [_value(x, filters) for x in node.operands]
    apply = _OPERATORS.get(node.what) or filters[node.what]
    if len(operands) == 1:
        return lambda scope, only=operands[0]: apply(only(scope))
    return lambda scope, a=operands[0], b=operands[1]: apply(a(scope), b(scope))


def _with_position(items: Iterable) -> Iterator[tuple[object, dict]]:
    """Each item with its place; reads only one item ahead."""
    items, index = iter(items), 0
    held = next(items, items)
    while held is not items:
        following = next(items, items)
        yield held, {"index0": index, "first": index == 0, "last": following is items}
        held, index = following, index + 1


def _body(nodes: tuple, filters: Filters, learned: bool) -> Callable[[Scope], Iterator[Piece]]:
    steps = [_step(node, filters, learned) for node in nodes]

    def run(scope: Scope) -> Iterator[Piece]:
        for step in steps:
            yield from step(scope)

    return run


def _step(node: object, filters: Filters, learned: bool) -> Callable[[Scope], Iterable[Piece]]:
    if isinstance(node, Output):
        if isinstance(node.value, Const):
            fixed = [(_text(node.value.value), learned)]
            return lambda scope: fixed
        value = _value(node.value, filters)
        return lambda scope: [(_text(value(scope)), learned)]
    if isinstance(node, Learned):
        return _body(node.body, filters, True)
    if isinstance(node, Choice):
        test, then, other = _value(node.test, filters), _body(node.then, filters, learned), _body(node.other, filters, learned)
        return lambda scope: then(scope) if test(scope) else other(scope)
    over, body = _value(node.over, filters), _body(node.body, filters, learned)

    def loop(scope: Scope) -> Iterator[Piece]:
        for item, position in _with_position(over(scope) or ()):
            yield from body({**scope, node.name: item, "loop": position})

    return loop


def compile_template(source: str, filters: Filters) -> Callable[[Scope], Iterator[Piece]]:
    """A function that renders a scope piece by piece as (text, whether a model learns to write it)."""
    return _body(parse(source, filters), filters, False)
