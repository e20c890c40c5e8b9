"""A compiler for a small, sandboxed chat template language.

A template is text with ``{{ expression }}``, ``{% if %}`` (with ``elif`` and ``else``), ``{% for
name in items %}`` (with ``loop.index0``, ``loop.first`` and ``loop.last``), ``{% set name =
expression %}``, ``{# comments #}``, and ``{% generation %}`` blocks that mark training targets.
Expressions support constants, variables, fields, indexing, ``+ - %``, comparisons, ``and or not``,
``a if b else c`` and the ``FILTERS``. Calls are not supported and field access is only a mapping
lookup, so a template can access only the values passed to it.

Compilation parses the template into a syntax tree, folds constants and converts it to closures.
"""

import ast
import operator
import re
from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass, field
from typing import Any

TAG_PATTERN = re.compile(r"\{\{(.*?)\}\}|\{%\s*(\w+)(.*?)%\}|\{#.*?#\}", re.DOTALL)
BINDING_PATTERNS = {
    "for": re.compile(r"(\w+)\s+in\s(.*)", re.S),
    "set": re.compile(r"(\w+)\s*=(.*)", re.S),
}

FILTERS = {"trim": str.strip, "lower": str.lower, "upper": str.upper, "length": len}
OPERATORS = {
    ast.Add: operator.add,
    ast.Sub: operator.sub,
    ast.Mod: lambda number, divisor: operator.index(number) % divisor,
    ast.USub: operator.neg,
    ast.Not: operator.not_,
    ast.Eq: operator.eq,
    ast.NotEq: operator.ne,
    ast.Lt: operator.lt,
    ast.LtE: operator.le,
    ast.Gt: operator.gt,
    ast.GtE: operator.ge,
    ast.In: lambda item, container: item in container,
    ast.NotIn: lambda item, container: item not in container,
}


class TemplateError(ValueError):
    """Raised when a template is malformed or uses unsupported syntax."""


@dataclass(frozen=True)
class Node:
    """A syntax tree node.

    ============  ==================  =====================================
    kind          value               children
    ============  ==================  =====================================
    constant      constant value
    name          variable name
    apply         function            arguments
    if                                condition, then branch, else branch
    output                            expression
    set           variable name       expression
    for           loop variable name  iterable, block
    generation                        block
    block                             statements
    ============  ==================  =====================================
    """

    kind: str
    value: Any = None
    children: tuple["Node", ...] = ()


@dataclass
class RenderBuffer:
    """Accumulates rendered text and the code point spans of its ``generation`` blocks."""

    parts: list[str] = field(default_factory=list)
    generated: list[tuple[int, int]] = field(default_factory=list)
    length: int = 0

    @property
    def text(self) -> str:
        """The full rendered text."""
        return "".join(self.parts)


RenderStep = Callable[[dict[str, Any], RenderBuffer], Any]


def compile_template(
    source: str, constants: Mapping[str, Any]
) -> Callable[..., RenderBuffer]:
    """Compile a template into a render function that takes variables as keyword arguments."""
    step = compile_node(fold_constants(parse(source), constants))

    def render(**variables: Any) -> RenderBuffer:
        step(variables, out := RenderBuffer())
        return out

    return render


def parse(source: str) -> Node:
    """Parse a template into a syntax tree."""
    return _parse_block(_iter_tags(source), ("end",))[0]


def fold_constants(node: Node, constants: Mapping[str, Any]) -> Node:
    """Substitute constants, evaluate constant expressions and merge adjacent text nodes."""
    if node.kind in BINDING_PATTERNS and node.value in constants:
        raise TemplateError(f"{node.value} is a constant")
    if node.kind == "name" and node.value in constants:
        return Node("constant", constants[node.value])
    if (
        node.kind == "if"
        and (test := fold_constants(node.children[0], constants)).kind == "constant"
    ):
        return fold_constants(node.children[1 if test.value else 2], constants)

    children = tuple(fold_constants(child, constants) for child in node.children)
    if node.kind == "apply" and all(child.kind == "constant" for child in children):
        return Node("constant", node.value(*(child.value for child in children)))
    return Node(
        node.kind,
        node.value,
        _merge_text(children) if node.kind == "block" else children,
    )


def compile_node(node: Node) -> RenderStep:
    """Compile a node into a closure that evaluates it."""
    value = node.value
    steps = [compile_node(child) for child in node.children]

    def render_output(scope: dict[str, Any], out: RenderBuffer) -> None:
        out.parts.append(_as_text(steps[0](scope, out)))
        out.length += len(out.parts[-1])

    def render_loop(scope: dict[str, Any], out: RenderBuffer) -> None:
        items = steps[0](scope, out) or ()
        for index, item in enumerate(items):
            loop_context = {
                "index0": index,
                "first": index == 0,
                "last": index == len(items) - 1,
            }
            steps[1](scope | {value: item, "loop": loop_context}, out)

    def render_generation(scope: dict[str, Any], out: RenderBuffer) -> None:
        start = out.length
        num_prior_spans = len(out.generated)
        steps[0](scope, out)
        out.generated[num_prior_spans:] = [(start, out.length)]

    return {
        "constant": lambda scope, out: value,
        "name": lambda scope, out: scope.get(value),
        "apply": lambda scope, out: value(*[step(scope, out) for step in steps]),
        "if": lambda scope, out: steps[1 if steps[0](scope, out) else 2](scope, out),
        "set": lambda scope, out: scope.update({value: steps[0](scope, out)}),
        "block": lambda scope, out: [step(scope, out) for step in steps],
        "output": render_output,
        "for": render_loop,
        "generation": render_generation,
    }[node.kind]


def _iter_tags(source: str) -> Iterator[tuple[str, str]]:
    """Yield (keyword, content) for each tag, including ``text``, ``output`` and a final ``end``."""
    offset = 0
    for tag in TAG_PATTERN.finditer(source):
        yield "text", source[offset : tag.start()]
        if tag.lastindex:
            yield ("output", tag[1]) if tag.lastindex == 1 else (tag[2], tag[3].strip())
        offset = tag.end()
    yield from [("text", source[offset:]), ("end", "")]


def _parse_block(
    tags: Iterator[tuple[str, str]], end_tags: tuple[str, ...]
) -> tuple[Node, str, str]:
    """Parse up to one of ``end_tags``; return the block and that tag's keyword and content."""
    statements = []
    while (tag := next(tags))[0] not in end_tags:
        statements.append(_parse_statement(*tag, tags))
    return Node("block", children=tuple(statements)), *tag


def _parse_statement(
    keyword: str, content: str, tags: Iterator[tuple[str, str]]
) -> Node:
    if keyword == "text":
        if re.search(r"\{[{%#]", content):
            raise TemplateError(f"a tag is not closed in {content!r}")
        return _make_text_node(content)
    if keyword == "output":
        return Node("output", children=(_parse_expression(content),))
    if keyword == "generation":
        return Node("generation", children=(_parse_block(tags, ("endgeneration",))[0],))
    if keyword == "if":
        then_node, end_tag, condition = _parse_block(tags, ("elif", "else", "endif"))
        if end_tag == "elif":
            else_node = _parse_statement("if", condition, tags)
        else:
            else_node = (
                _parse_block(tags, ("endif",))[0]
                if end_tag == "else"
                else Node("block")
            )
        return Node("if", children=(_parse_expression(content), then_node, else_node))
    if keyword in BINDING_PATTERNS and (
        binding := BINDING_PATTERNS[keyword].fullmatch(content)
    ):
        body = (_parse_block(tags, ("endfor",))[0],) if keyword == "for" else ()
        return Node(keyword, binding[1], (_parse_expression(binding[2]), *body))
    raise TemplateError(f"unexpected {keyword} {content}".strip())


def _parse_expression(source: str) -> Node:
    try:
        return _convert_python_ast(ast.parse(f"({source})", mode="eval").body)
    except SyntaxError as error:
        raise TemplateError(f"not an expression: {source}") from error


def _convert_python_ast(syntax: ast.expr) -> Node:
    """Convert a Python expression AST to a template node, rejecting any syntax not listed here."""

    def make_apply_node(function: Callable, *arguments: ast.expr) -> Node:
        return Node("apply", function, tuple(map(_convert_python_ast, arguments)))

    match syntax:
        case ast.Constant(str() | int() | None as value):
            return Node("constant", value)
        case ast.Name(name):
            return Node("name", name)
        case ast.Attribute(owner, name):
            return make_apply_node(_get_item, owner, ast.Constant(name))
        case ast.Subscript(owner, key):
            return make_apply_node(_get_item, owner, key)
        case ast.List(items) | ast.Tuple([_, *_] as items):
            return make_apply_node(lambda *values: values, *items)
        case ast.BinOp(operand, ast.BitOr(), ast.Name(name)) if name in FILTERS:
            return make_apply_node(FILTERS[name], operand)
        case ast.BinOp(left, op, right) | ast.Compare(left, [op], [right]) if (
            type(op) in OPERATORS
        ):
            return make_apply_node(OPERATORS[type(op)], left, right)
        case ast.UnaryOp(op, operand) if type(op) in OPERATORS:
            return make_apply_node(OPERATORS[type(op)], operand)
        case ast.BoolOp(op, [first, *others]):
            rest = ast.BoolOp(op, others) if len(others) > 1 else others[0]
            branches = (rest, first) if isinstance(op, ast.And) else (first, rest)
            return _convert_python_ast(ast.IfExp(first, *branches))
        case ast.IfExp(test, then_expr, else_expr):
            return Node(
                "if",
                children=tuple(map(_convert_python_ast, (test, then_expr, else_expr))),
            )
    raise TemplateError(f"not allowed in a template: {ast.unparse(syntax)}")


def _get_item(owner: Any, key: Any) -> Any:
    """Return ``owner[key]`` for a dict, list or tuple, or None if there is no such item."""
    if isinstance(owner, dict):
        return owner.get(key)
    is_valid_index = isinstance(owner, list | tuple) and key in range(
        -len(owner), len(owner)
    )
    return owner[key] if is_valid_index else None


def _merge_text(statements: tuple[Node, ...]) -> tuple[Node, ...]:
    merged, text = [], ""
    for statement in statements:
        for node in statement.children if statement.kind == "block" else [statement]:
            if node.kind == "output" and node.children[0].kind == "constant":
                text += _as_text(node.children[0].value)
            else:
                merged += [_make_text_node(text), node] if text else [node]
                text = ""
    return (*merged, _make_text_node(text)) if text else tuple(merged)


def _make_text_node(text: str) -> Node:
    return Node("output", children=(Node("constant", text),))


def _as_text(value: Any) -> str:
    return "" if value is None else str(value)
