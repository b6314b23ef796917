"""A tiny ONNX network for tests: GlobalAveragePool then Flatten, so each picture's
features are its three channel means. Encoded by hand (the onnx package is absent)."""


def _varint(n):
    out = bytearray()
    while True:
        b = n & 0x7F
        n >>= 7
        out.append(b | 0x80 if n else b)
        if not n:
            return bytes(out)


def _f(field, wire, payload):
    key = _varint((field << 3) | wire)
    if wire == 0:
        return key + _varint(payload)
    return key + _varint(len(payload)) + payload


def _s(field, text):
    return _f(field, 2, text.encode())


def _value(name, dims):
    shape = b"".join(_f(1, 2, _s(2, d) if isinstance(d, str) else _f(1, 0, d)) for d in dims)
    return _s(1, name) + _f(2, 2, _f(1, 2, _f(1, 0, 1) + _f(2, 2, shape)))


def pool_model(relu: bool = False) -> bytes:
    """With ``relu`` a layer as large as the pictures comes first."""
    first = _f(1, 2, _s(1, "x") + _s(2, "r") + _s(4, "Relu")) if relu else b""
    pool = _s(1, "r" if relu else "x") + _s(2, "g") + _s(4, "GlobalAveragePool")
    flat = _s(1, "g") + _s(2, "y") + _s(4, "Flatten") + _f(5, 2, _s(1, "axis") + _f(3, 0, 1) + _f(20, 0, 2))
    graph = (first + _f(1, 2, pool) + _f(1, 2, flat) + _s(2, "pool")
             + _f(11, 2, _value("x", ["N", 3, "H", "W"])) + _f(12, 2, _value("y", ["N", 3])))
    return _f(1, 0, 8) + _f(7, 2, graph) + _f(8, 2, _s(1, "") + _f(2, 0, 13))
