"""The standard normal quantile function, which Spark lacks."""

from functools import reduce

from hotfire.functions.values import double_literal

# Numerator and denominator coefficients, highest power first, of the three rational approximations in
# Wichura (1988), "Algorithm AS 241: The percentage points of the normal distribution".
_CENTRAL_COEFFICIENTS = (
    (
        2509.0809287301226727,
        33430.575583588128105,
        67265.770927008700853,
        45921.953931549871457,
        13731.693765509461125,
        1971.5909503065514427,
        133.14166789178437745,
        3.3871328727963666080,
    ),
    (
        5226.4952788528545610,
        28729.085735721942674,
        39307.895800092710610,
        21213.794301586595867,
        5394.1960214247511077,
        687.18700749205790830,
        42.313330701600911252,
        1.0,
    ),
)
_TAIL_COEFFICIENTS = (
    (
        7.7454501427834140764e-4,
        2.2723844989269184583e-2,
        0.24178072517745061177,
        1.2704582524523683826,
        3.6478483247632046050,
        5.7694972214606914055,
        4.6303378461565452959,
        1.4234371107496835773,
    ),
    (
        1.0507500716444168432e-9,
        5.4759380849953449460e-4,
        1.5198666563616457197e-2,
        0.14810397642748007459,
        0.68976733498510000455,
        1.6763848301838038494,
        2.0531916266377588219,
        1.0,
    ),
)
_FAR_TAIL_COEFFICIENTS = (
    (
        2.0103343992922881327e-7,
        2.7115555687434875782e-5,
        1.2426609473880784386e-3,
        2.6532189526576123093e-2,
        0.29656057182850489123,
        1.7848265399172913358,
        5.4637849111641143699,
        6.6579046435011037772,
    ),
    (
        2.0442631033899397856e-15,
        1.4215117583164458887e-7,
        1.8463183175100546818e-5,
        7.8686913114561325910e-4,
        1.4875361290850614853e-2,
        0.13692988092273580531,
        0.59983220655588793769,
        1.0,
    ),
)


def _polynomial(coefficients: tuple[float, ...], x: str) -> str:
    return reduce(
        lambda acc, coefficient: f"({acc} * {x} + {coefficient})",
        map(double_literal, coefficients),
    )


def _rational_function(
    approximation: tuple[tuple[float, ...], tuple[float, ...]], x: str
) -> str:
    return " / ".join(
        _polynomial(coefficients, f"({x})") for coefficients in approximation
    )


def normal_quantile(probability: str) -> str:
    """Return SQL for the standard normal inverse CDF at ``probability``, accurate to about 16 digits."""
    offset = f"({probability} - 0.5D)"
    tail_arg = f"sqrt(-ln(least({probability}, 1 - {probability})))"
    return (
        f"CASE WHEN abs({offset}) <= 0.425D "
        f"THEN {offset} * {_rational_function(_CENTRAL_COEFFICIENTS, f'0.180625D - {offset} * {offset}')} "
        f"WHEN {tail_arg} <= 5 THEN sign({offset}) * {_rational_function(_TAIL_COEFFICIENTS, f'{tail_arg} - 1.6D')} "
        f"ELSE sign({offset}) * {_rational_function(_FAR_TAIL_COEFFICIENTS, f'{tail_arg} - 5')} END"
    )
