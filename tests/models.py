"""Brute-force sequential models of the shop's request handling.

Each model processes one request at a time in arrival order, exactly as a
single shop server would, using plain Python over pandas rows.  Tests compare
the distributed operators with these models on small tables.
"""

from __future__ import annotations

import json
import re
from decimal import ROUND_HALF_UP, Decimal, InvalidOperation

import pandas as pd

WEI_PER_UNIT = 620000000000000
ADDRESS = re.compile(r"(0x)?[0-9a-fA-F]{40}")
PRICE = re.compile(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?")
EMAIL = re.compile(r"[^@]+@[^@]+\.[^@]{2,}")


def read(root: str, name: str) -> pd.DataFrame:
    return pd.read_parquet(f"{root}/{name}.parquet")


# Catalog -------------------------------------------------------------------

def csv_fields(raw: str) -> list[str]:
    if raw == "":
        return []
    fields, i, n = [], 0, len(raw)
    while True:
        if i < n and raw[i] == '"':
            j, buf, closed = i + 1, [], False
            while j < n:
                if raw[j] == '"':
                    if j + 1 < n and raw[j + 1] == '"':
                        buf.append('"')
                        j += 2
                        continue
                    if j + 1 == n or raw[j + 1] == ",":
                        closed = True
                        j += 1
                    break
                buf.append(raw[j])
                j += 1
            if closed:
                fields.append("".join(buf))
                if j == n:
                    return fields
                i = j + 1
                continue
        k = raw.find(",", i)
        if k < 0:
            fields.append(raw[i:])
            return fields
        fields.append(raw[i:k])
        i = k + 1


def price_cents(text: str):
    t = text.strip(" ")
    if not PRICE.fullmatch(t):
        return None
    try:
        v = Decimal(t)
    except InvalidOperation:
        return None
    if not v.is_finite() or abs(v) >= Decimal(10) ** 16:
        return None
    c = v.quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)
    return c if c > 0 else None


def line_failure(fields, known_names, line_no):
    """(rule, message) of the first failing rule, or None."""
    if len(fields) != 3 or "" in fields[0].split("|") or fields[1] == "":
        return "R1", f"Incorrect number of values on line {line_no}."
    cats, name, price = fields
    if price == "":
        return "R2", f"Incorrect quantity on line {line_no}."
    if price_cents(price) is None:
        return "R3", f"Incorrect price on line {line_no}."
    if name.lower() in known_names:
        return "R4", f"Product {name} already exists."
    return None


def catalog_model(root: str):
    lines = read(root, "catalog_lines").drop_duplicates(["upload_id", "line_no"])
    products = read(root, "products")
    categories = read(root, "categories")
    names = set(products["name"].str.lower())
    cat_by_key = {}
    for cid, cname in sorted(zip(categories["category_id"], categories["name"])):
        cat_by_key.setdefault(cname.lower(), cname)
    uploads = lines.groupby("upload_id")["received_at"].min().reset_index()
    uploads = uploads.sort_values(["received_at", "upload_id"])
    verdicts, new_products, created, links = [], [], {}, set()
    per_upload = {u: g.sort_values("line_no") for u, g in lines.groupby("upload_id")}
    for upload_id, received_at in zip(uploads["upload_id"], uploads["received_at"]):
        g = per_upload[upload_id]
        seen = set()
        failure = None
        parsed = []
        for line_no, raw in zip(g["line_no"], g["raw"]):
            f = csv_fields(raw)
            fail = line_failure(f, names | seen, line_no)
            if fail:
                failure = (line_no, fail[1])
                break
            seen.add(f[1].lower())
            parsed.append((line_no, f))
        accepted = failure is None
        verdicts.append(dict(upload_id=upload_id, received_at=received_at, line_count=len(g), accepted=accepted,
                             failed_line=None if accepted else failure[0],
                             message=None if accepted else failure[1],
                             products_added=len(g) if accepted else 0))
        if not accepted:
            continue
        for line_no, (cats, name, price) in parsed:
            names.add(name.lower())
            new_products.append(dict(upload_id=upload_id, line_no=line_no, name=name, price=price_cents(price)))
            for pos, tok in enumerate(cats.split("|")):
                key = tok.lower()
                if key not in cat_by_key and key not in created:
                    created[key] = dict(name=tok, first_upload_id=upload_id, first_line_no=line_no)
                links.add((upload_id, line_no, cat_by_key.get(key) or created[key]["name"]))
    return (pd.DataFrame(verdicts), pd.DataFrame(new_products), pd.DataFrame(list(created.values())),
            pd.DataFrame(sorted(links), columns=["upload_id", "line_no", "category_name"]))


# JSON requests --------------------------------------------------------------

class _Int:
    """An integer literal as written (any size)."""

    def __init__(self, text):
        self.value = int(text)


def _no_constants(name):
    raise ValueError(name)


def load_json(body):
    try:
        return json.loads(body, parse_int=_Int, parse_constant=_no_constants)
    except (ValueError, RecursionError):
        return _BAD


_BAD = object()


def nonneg_int(v):
    return isinstance(v, _Int) and v.value >= 0


def order_model(root: str):
    reqs = read(root, "order_requests").drop_duplicates("seq").sort_values("seq")
    prices = dict(zip(read(root, "products")["product_id"], read(root, "products")["price"]))
    next_id = int(read(root, "shop_orders")["order_id"].max()) + 1
    out = []
    for seq, ts, email, body in zip(reqs["seq"], reqs["ts"], reqs["email"], reqs["body"]):
        doc = load_json(body)
        msg = None
        items = None
        if not isinstance(doc, dict) or not isinstance(doc.get("requests", _BAD), list):
            msg = "Field requests is missing."
        else:
            items = doc["requests"]
            for i, it in enumerate(items):
                if not isinstance(it, dict) or "id" not in it:
                    msg = f"Product id is missing for request number {i}."
                elif "quantity" not in it:
                    msg = f"Product quantity is missing for request number {i}."
                elif not nonneg_int(it["id"]):
                    msg = f"Invalid product id for request number {i}."
                elif not nonneg_int(it["quantity"]):
                    msg = f"Invalid product quantity for request number {i}."
                elif it["id"].value not in prices:
                    msg = f"Invalid product for request number {i}."
                if msg:
                    break
            if msg is None:
                addr = doc.get("address", _BAD)
                if addr is _BAD or addr == "":
                    msg = "Field address is missing."
                elif not isinstance(addr, str) or not ADDRESS.fullmatch(addr):
                    msg = "Invalid address."
                elif len({it["id"].value for it in items}) < len(items):
                    msg = "Duplicate product."
        row = dict(seq=seq, accepted=msg is None, message=msg, order_id=None, price=None, created_at=ts, email=email)
        if msg is None:
            row["order_id"] = next_id
            next_id += 1
            row["price"] = sum((prices[it["id"].value] * it["quantity"].value for it in items), Decimal("0.00"))
        out.append(row)
    return pd.DataFrame(out)


# Order lifecycle ----------------------------------------------------------------

def replay_model(root: str, apply: bool = True):
    """Judge commands in seq order; with ``apply=False`` each sees only the given state."""
    cmds = read(root, "order_commands").drop_duplicates("seq").sort_values("seq")
    orders = read(root, "shop_orders").set_index("order_id")
    state = {}
    for r in read(root, "escrow_contracts").itertuples():
        o = orders.loc[r.order_id] if r.order_id in orders.index else None
        state[r.order_id] = dict(
            status=None if o is None else o["status"], stage=int(r.stage), courier=r.courier_address,
            customer=r.customer_address,
            amount=None if o is None else int(o["price"] * WEI_PER_UNIT))
    out = []
    for c in cmds.itertuples():
        doc = load_json(c.body)
        oid = None
        st = None
        if not isinstance(doc, dict) or "id" not in doc:
            msg = "Missing order id."
        else:
            if nonneg_int(doc["id"]) and doc["id"].value < 2 ** 63:
                oid = doc["id"].value
            st = state.get(oid)
            msg = None
            if st is None:
                msg = "Invalid order id."
            elif not apply:
                st = dict(st)
        before = None if st is None else st["stage"]
        signed_msg = None
        if not c.has_keys:
            signed_msg = "Missing keys."
        elif not c.has_passphrase:
            signed_msg = "Missing passphrase."
        elif c.signer is None:
            signed_msg = "Invalid credentials."
        if c.action not in ("pay", "pickup", "deliver"):
            msg = "Unknown action."
        elif msg is None and c.action == "pay":
            bal = int(c.balance_wei) if c.balance_wei is not None and not pd.isna(c.balance_wei) else 0
            fee = int(c.fee_wei) if c.fee_wei is not None and not pd.isna(c.fee_wei) else 0
            if signed_msg:
                msg = signed_msg
            elif st["stage"] != 0:
                msg = "Transfer already complete."
            elif bal < st["amount"] + fee:
                msg = "Insufficient funds"
            else:
                st["stage"] = 1
        elif msg is None and c.action == "pickup":
            addr = doc.get("address", _BAD)
            if st["status"] != "CREATED":
                msg = "Invalid order id."
            elif addr is _BAD or addr == "":
                msg = "Missing address."
            elif (not isinstance(addr, str) or not ADDRESS.fullmatch(addr)
                  or set(addr.lower().removeprefix("0x")) == {"0"}):
                msg = "Invalid address."
            elif st["stage"] != 1:
                msg = "Transfer not complete."
            elif st["courier"] is not None:
                msg = "Delivery not complete."
            else:
                low = addr.lower()
                st.update(stage=2, status="PENDING", courier=low if low.startswith("0x") else "0x" + low)
        elif msg is None and c.action == "deliver":
            if st["status"] != "PENDING":
                msg = "Invalid order id."
            elif signed_msg:
                msg = signed_msg
            elif c.signer.lower() != st["customer"].lower():
                msg = "Invalid customer account."
            elif st["stage"] == 0:
                msg = "Transfer not complete."
            elif st["stage"] != 2:
                msg = "Delivery not complete."
            else:
                st.update(stage=3, status="COMPLETE")
        after = None if st is None else st["stage"]
        courier = st["courier"] if st is not None and msg is None and c.action == "pickup" else None
        out.append(dict(seq=c.seq, order_id=oid, accepted=msg is None, message=msg, action=c.action,
                        stage_before=before, stage_after=after, courier=courier))
    return pd.DataFrame(out), state


# Accounts -------------------------------------------------------------------------

def signup_failure(r):
    for f in ("forename", "surname", "email", "password"):
        v = getattr(r, f)
        if v is None or v == "":
            return f"Field {f} is missing."
    if not EMAIL.match(r.email):
        return "Invalid email."
    p = r.password
    if not (8 <= len(p) <= 256 and any(ch.islower() for ch in p) and any(ch.isupper() for ch in p)
            and any(ch.isdigit() for ch in p)):
        return "Invalid password."
    return None


def accounts_model(root: str):
    reqs = read(root, "auth_requests").drop_duplicates("seq").sort_values("seq")
    accounts = read(root, "accounts")
    taken = set(accounts["email"].str.lower())
    next_id = int(accounts["user_id"].max()) + 1
    reg = []
    for r in reqs[reqs["action"].isin(["register_customer", "register_courier"])].itertuples():
        msg = signup_failure(r)
        if msg is None and r.email.lower() in taken:
            msg = "Email already exists."
        uid = None
        if msg is None:
            taken.add(r.email.lower())
            uid, next_id = next_id, next_id + 1
        reg.append(dict(seq=r.seq, email=r.email, accepted=msg is None, message=msg,
                        role_id=2 if r.action == "register_customer" else 3, user_id=uid))
    by_email = {e.lower(): u for e, u in zip(accounts["email"], accounts["user_id"])}
    dels = []
    for r in reqs[reqs["action"] == "delete"].itertuples():
        key = (r.email or "").lower()
        uid = by_email.pop(key, None) if key else None
        dels.append(dict(seq=r.seq, email=r.email, accepted=uid is not None,
                         message=None if uid is not None else "Unknown user.", user_id=uid))
    # Merge: sign-ups and deletions interleaved.
    live = {e.lower(): dict(email=e, forename=f, surname=s, credential=c, role_id=ro, origin="existing",
                            registered_seq=None)
            for e, f, s, c, ro in zip(accounts["email"], accounts["forename"], accounts["surname"],
                                      accounts["credential"], accounts["role_id"])}
    for r in reqs.itertuples():
        if r.action in ("register_customer", "register_courier"):
            if signup_failure(r) is None and r.email.lower() not in live:
                live[r.email.lower()] = dict(email=r.email, forename=r.forename, surname=r.surname,
                                             credential=r.credential,
                                             role_id=2 if r.action == "register_customer" else 3,
                                             origin="registered", registered_seq=r.seq)
        elif r.action == "delete" and r.email:
            live.pop(r.email.lower(), None)
    logins = []
    acc = {(e.lower(), c): (u, f, s, ro) for e, c, u, f, s, ro in zip(
        accounts["email"], accounts["credential"], accounts["user_id"], accounts["forename"],
        accounts["surname"], accounts["role_id"])}
    for r in reqs[reqs["action"] == "login"].itertuples():
        msg = None
        if r.email is None or r.email == "":
            msg = "Field email is missing."
        elif r.password is None or r.password == "":
            msg = "Field password is missing."
        elif not EMAIL.match(r.email):
            msg = "Invalid email."
        hit = None if msg else acc.get((r.email.lower(), r.credential))
        if msg is None and hit is None:
            msg = "Invalid credentials."
        logins.append(dict(seq=r.seq, accepted=msg is None, message=msg, user_id=hit[0] if hit else None))
    return pd.DataFrame(reg), pd.DataFrame(dels), pd.DataFrame(list(live.values())), pd.DataFrame(logins)


# Search ------------------------------------------------------------------------

def term_regex(term):
    if term is None or term == "":
        return None
    out, i = [], 0
    t = term.lower()
    while i < len(t):
        ch = t[i]
        if ch == "\\":
            out.append(re.escape(t[i + 1]) if i + 1 < len(t) else re.escape("\\"))
            i += 2
            continue
        out.append(".*" if ch == "%" else "." if ch == "_" else re.escape(ch))
        i += 1
    return re.compile("".join(out), re.S)


def term_match(rx, text):
    return rx is None or rx.search(text.lower()) is not None


def search_model(root: str, calls: pd.DataFrame):
    products = read(root, "products")
    categories = read(root, "categories")
    links = read(root, "product_categories").drop_duplicates()
    links = links[links["product_id"].isin(products["product_id"]) & links["category_id"].isin(categories["category_id"])]
    pname = dict(zip(products["product_id"], products["name"]))
    cname = dict(zip(categories["category_id"], categories["name"]))
    out = []
    for r in calls.itertuples():
        allowed = r.roles is not None and "customer" in list(r.roles)
        if not allowed:
            out.append(dict(seq=r.seq, allowed=False, product_count=None, category_count=None))
            continue
        nr, cr = term_regex(r.name), term_regex(r.category)
        ok = [(p, c) for p, c in zip(links["product_id"], links["category_id"])
              if term_match(nr, pname[p]) and term_match(cr, cname[c])]
        out.append(dict(seq=r.seq, allowed=True, product_count=len({p for p, _ in ok}),
                        category_count=len({c for _, c in ok})))
    return pd.DataFrame(out)
