"""Parse and evaluate SPDX licence expressions.

Example: ``(MIT OR Apache-2.0) AND GPL-2.0+ WITH Classpath-exception-2.0``.
"""

import re
from collections.abc import Callable, Iterable, Sequence

PRECEDENCE = {"or": 1, "and": 2, "with": 3}

# Fraction by which a WITH exception reduces its licence's restrictiveness score.
EXCEPTION_RELIEF = 0.25

_TOKEN = re.compile(
    rb"[ \t]*([()]|[a-z0-9](?:[a-z0-9.:-]*[a-z0-9])?\+?)", re.IGNORECASE
)


class MalformedExpression(ValueError):
    """Raised when the tokens do not form a valid licence expression."""


def tokenize_expression(text: bytes, offset: int) -> tuple[list[str], int]:
    """Return the lowercase tokens of the expression at ``offset``, and its end offset.

    Tokenizing stops at the end of the line, at an unsupported character, or where one operand
    follows another without an operator.
    """
    tokens, after_operand = [], False
    while match := _TOKEN.match(text, offset):
        token = match[1].lower().decode()
        if after_operand and token != ")" and token not in PRECEDENCE:
            break
        tokens.append(token)
        offset = match.end()
        after_operand = token != "(" and token not in PRECEDENCE
    return tokens, offset


def to_postfix(tokens: Iterable[str]) -> list[str]:
    """Convert infix tokens to postfix order using Dijkstra's shunting-yard algorithm."""
    output, op_stack, previous = [], [], "("
    for token in ("(", *tokens, ")"):
        expects_operand = previous == "(" or previous in PRECEDENCE
        ends_operand = token == ")" or token in PRECEDENCE
        if (
            expects_operand == ends_operand
            or (previous, token) == ("with", "(")
            or (ends_operand and not op_stack)
        ):
            raise MalformedExpression(f"Unexpected {token!r} after {previous!r}")
        if ends_operand:
            while op_stack[-1] != "(" and PRECEDENCE[op_stack[-1]] >= PRECEDENCE.get(
                token, 0
            ):
                output.append(op_stack.pop())
        if token == ")":
            op_stack.pop()
        else:
            (op_stack if ends_operand or token == "(" else output).append(token)
        previous = token
    if op_stack:
        raise MalformedExpression("A bracket is never closed")
    return output


def evaluate(postfix: Sequence[str], score_license: Callable[[str], float]) -> float:
    """Compute the restrictiveness score of a postfix expression.

    ``or`` takes the lower score, ``and`` the higher, and ``with`` applies ``EXCEPTION_RELIEF``.
    """
    stack: list[float] = []
    for token in postfix:
        if token not in PRECEDENCE:
            stack.append(score_license(token))
            continue
        right, left = stack.pop(), stack.pop()
        discounted = left * (1 - EXCEPTION_RELIEF)
        stack.append(
            {"or": min(left, right), "and": max(left, right), "with": discounted}[token]
        )
    return stack[0]


def extract_license_ids(tokens: Sequence[str]) -> list[str]:
    """Return the licence identifiers in an expression, excluding exception identifiers."""
    return [
        token
        for previous, token in zip(("(", *tokens), tokens)
        if token not in ("(", ")", *PRECEDENCE) and previous != "with"
    ]
