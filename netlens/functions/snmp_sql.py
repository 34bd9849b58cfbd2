"""SNMP label and value expressions written as Spark SQL.

These generic expressions run over catalogue columns (index layouts,
lookups, enums, regexes) joined to each varbind.  Written as SQL text they
are parsed once on the JVM instead of being assembled call by call.
"""

from __future__ import annotations

REPLACEMENT = "�"
LABEL_TYPE = "array<struct<name:string,value:string,arcs:array<bigint>>>"
SPEC_TYPE = ("array<struct<labelname:string,type:string,fixed_size:int,implied:boolean,"
             "enum_values:array<struct<code:int,text:string>>>>")
LOOKUP_TYPE = "array<struct<labels:array<string>,labelname:string,oid:string,type:string>>"
ENUM_TYPE = "array<struct<code:int,text:string>>"
REGEX_TYPE = "array<struct<suffix:string,regex:string,value:string>>"
INT_TYPES = "('gauge', 'counter', 'Integer', 'Integer32')"


def hex_pairs(x: str, sep: str) -> str:
    return f"array_join(transform({x}, a -> lpad(upper(hex(a)), 2, '0')), '{sep}')"


def arcs_octet(x: str) -> str:
    return f"IF(size({x}) = 0, '', concat('0x', {hex_pairs(x, '')}))"


def valid_text(b: str) -> str:
    return f"regexp_replace(make_valid_utf8(cast({b} AS STRING)), '{REPLACEMENT}+', '{REPLACEMENT}')"


def arcs_text(x: str) -> str:
    return valid_text(f"unhex({hex_pairs(x, '')})")


def arcs_ipv4(x: str) -> str:
    return f"array_join(transform({x}, a -> cast(a AS STRING)), '.')"


def arcs_ipv6(x: str) -> str:
    return (f"array_join(transform(sequence(0, 7), i -> lpad(upper(hex(get({x}, i * 2) * 256 "
            f"+ get({x}, i * 2 + 1))), 4, '0')), ':')")


def index_labels(arcs: str = "index_arcs") -> str:
    """label_list from the index layouts in ``indexes``: a fold whose state is (offset, labels)."""
    A = arcs
    code = f"coalesce(get({A}, st.off), 0)"
    strings = "s.type IN ('OctetString', 'DisplayString')"
    n = f"""CASE WHEN s.type IN ('gauge', 'counter', 'Integer', 'Integer32', 'EnumAsInfo') THEN 1
      WHEN s.type = 'PhysAddress48' THEN 6
      WHEN s.type = 'InetAddressIPv4' THEN 4
      WHEN s.type = 'InetAddressIPv6' THEN 16
      WHEN {strings} AND coalesce(s.implied, false) THEN greatest(size({A}) - st.off, 0)
      WHEN {strings} AND coalesce(s.fixed_size, 0) > 0 THEN s.fixed_size
      WHEN {strings} THEN cast({code} + 1 AS INT)
      WHEN s.type = 'InetAddress' AND {code} = 1 THEN 6
      WHEN s.type = 'InetAddress' AND {code} = 2 THEN 18
      WHEN s.type IN ('InetAddress', 'LldpPortId') THEN cast(coalesce(get({A}, st.off + 1), 0) + 2 AS INT)
      WHEN s.type = 'InetAddressMissingSize' AND {code} = 1 THEN 5
      WHEN s.type = 'InetAddressMissingSize' AND {code} = 2 THEN 17
      WHEN s.type = 'InetAddressMissingSize' THEN greatest(size({A}) - st.off, 0)
      ELSE 0 END"""
    used = (f"IF(n > 0, transform(sequence(0, n - 1), j -> coalesce(get({A}, st.off + j), 0L)), "
            f"cast(array() AS array<bigint>))")
    prefixed = f"{strings} AND NOT coalesce(s.implied, false) AND coalesce(s.fixed_size, 0) <= 0"
    content = f"IF({prefixed}, slice(u, 2, greatest(size(u) - 1, 0)), u)"
    head = "IF(s.type = 'InetAddress', 3, 2)"
    text = f"""CASE WHEN s.type IN {INT_TYPES} THEN cast(get(u, 0) AS STRING)
      WHEN s.type = 'EnumAsInfo' THEN coalesce(get(filter(s.enum_values, e -> e.code = get(u, 0)), 0).text,
                                               cast(get(u, 0) AS STRING))
      WHEN s.type = 'PhysAddress48' THEN {hex_pairs('u', ':')}
      WHEN s.type = 'InetAddressIPv4' THEN {arcs_ipv4('u')}
      WHEN s.type = 'InetAddressIPv6' THEN {arcs_ipv6('u')}
      WHEN s.type = 'OctetString' THEN {arcs_octet(content)}
      WHEN s.type = 'DisplayString' THEN {arcs_text(content)}
      WHEN s.type IN ('InetAddress', 'InetAddressMissingSize') AND get(u, 0) = 1
        THEN {arcs_ipv4(f'slice(u, {head}, 4)')}
      WHEN s.type IN ('InetAddress', 'InetAddressMissingSize') AND get(u, 0) = 2
        THEN {arcs_ipv6(f'slice(u, {head}, 16)')}
      WHEN s.type = 'LldpPortId' AND get(u, 0) = 3 THEN {hex_pairs('slice(u, 3, size(u))', ':')}
      WHEN s.type = 'LldpPortId' AND get(u, 0) IN (1, 2, 5, 7) THEN {arcs_text('slice(u, 3, size(u))')}
      ELSE {arcs_octet('u')} END"""
    item = f"named_struct('name', s.labelname, 'value', {text}, 'arcs', u)"
    step = (f"(st, s) -> element_at(transform(array({n}), n -> element_at(transform(array({used}), "
            f"u -> named_struct('off', st.off + size(u), 'labels', concat(st.labels, "
            f"cast(array({item}) AS {LABEL_TYPE})))), 1)), 1)")
    specs = f"coalesce(indexes, cast(array() AS {SPEC_TYPE}))"
    simple = (f"cast(transform({specs}, (s, i) -> named_struct('name', s.labelname, "
              f"'value', cast(coalesce(get({A}, i), 0L) AS STRING), 'arcs', array(coalesce(get({A}, i), 0L)))) "
              f"AS {LABEL_TYPE})")
    fold = (f"aggregate({specs}, named_struct('off', 0, 'labels', cast(array() AS {LABEL_TYPE})), {step}, "
            f"st -> st.labels)")
    return f"CASE WHEN coalesce(simple_index, false) THEN {simple} ELSE {fold} END"


def label_arcs(name: str) -> str:
    return f"coalesce(get(filter(label_list, l -> l.name = {name}), 0).arcs, cast(array() AS array<bigint>))"


def lookup_fields(step: int) -> dict[str, str]:
    """The lookup at position ``step``: key OID, label name, type and delete flag."""
    lk = f"get(coalesce(lookups, cast(array() AS {LOOKUP_TYPE})), {step})"
    srcs = f"coalesce({lk}.labels, cast(array() AS array<string>))"
    arcs = f"flatten(transform({srcs}, x -> {label_arcs('x')}))"
    key = (f"IF(size({srcs}) > 0, concat_ws('.', {lk}.oid, "
           f"array_join(transform({arcs}, a -> cast(a AS STRING)), '.')), NULL)")
    return {"_loid": key, "_lname": f"{lk}.labelname", "_ltype": f"{lk}.type", "_ldel": f"size({srcs}) = 0"}


def lookup_apply() -> str:
    """New label_list after the lookup join (reply columns _li, _ltext, _lfound)."""
    found = "coalesce(_lfound, false)"
    value = f"IF({found}, _ltext, '')"
    arcs = f"IF({found} AND _li IS NOT NULL, array(cast(_li AS BIGINT)), {label_arcs('_lname')})"
    kept = "filter(label_list, l -> l.name != _lname)"
    return f"""CASE WHEN _lname IS NULL THEN label_list
      WHEN _ldel THEN {kept}
      ELSE concat({kept}, cast(array(named_struct('name', _lname, 'value', {value}, 'arcs', {arcs})) AS {LABEL_TYPE}))
      END"""


def regex_rows(text: str, number_re: str, end_anchor: str) -> str:
    """Per suffix (first-listed order): the first entry whose anchored regex matches and whose
    expanded template parses as a number.  ``number_re`` and ``end_anchor`` name columns."""
    rx = f"coalesce(regex_extracts, cast(array() AS {REGEX_TYPE}))"
    # The empty groups stand for those that a template names and the regex lacks.
    pat = f"concat('^(?:', e.regex, ')', {end_anchor}, '()()()()()()()()()')"
    expanded = f"regexp_replace({text}, {pat}, coalesce(e.value, '$1'))"
    val = f"IF(regexp_like({text}, {pat}) AND regexp_like({expanded}, {number_re}), try_cast({expanded} AS DOUBLE), NULL)"
    first = f"aggregate(filter({rx}, e -> e.suffix = sfx), CAST(NULL AS DOUBLE), (acc, e) -> coalesce(acc, {val}))"
    return (f"transform(array_distinct(transform({rx}, e -> e.suffix)), "
            f"sfx -> named_struct('m', concat(metric, sfx), 'v', {first}))")


def state_rows() -> str:
    enums = f"coalesce(enum_values, cast(array() AS {ENUM_TYPE}))"
    named = f"transform({enums}, e -> named_struct('s', e.text, 'v', IF(e.code = int_value, 1.0D, 0.0D)))"
    extra = (f"IF(exists({enums}, e -> e.code = int_value), cast(array() AS array<struct<s:string,v:double>>), "
             f"array(named_struct('s', cast(int_value AS STRING), 'v', 1.0D)))")
    return f"concat({named}, {extra})"


def bit_rows() -> str:
    enums = f"coalesce(enum_values, cast(array() AS {ENUM_TYPE}))"
    byte = "cast(conv(hex(substring(bytes_value, cast(floor(e.code / 8) + 1 AS INT), 1)), 16, 10) AS INT)"
    on = f"length(bytes_value) > floor(e.code / 8) AND ({byte} & cast(pow(2, 7 - pmod(e.code, 8)) AS INT)) != 0"
    return f"transform({enums}, e -> named_struct('f', e.text, 'v', IF({on}, 1.0D, 0.0D)))"


def enum_text() -> str:
    return "coalesce(get(filter(enum_values, e -> e.code = int_value), 0).text, cast(int_value AS STRING))"
