import math


def normalize(value):
    if isinstance(value, float):
        return "nan" if math.isnan(value) else round(value, 6)
    if isinstance(value, (list, tuple)):
        return tuple(normalize(v) for v in value)
    return value


def sort_key(row):
    return tuple((v is None, str(type(v)), v if v is not None else 0) for v in row)


def as_bag(rows):
    return sorted((tuple(normalize(v) for v in r) for r in rows), key=sort_key)
