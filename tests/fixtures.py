"""Small landing tables built in the tests.  All logins, texts and payloads are made up."""

from __future__ import annotations

import datetime as dt
import json

ISSUE_DOCS = "doc_id bigint, repo_id bigint, file_name string, fetched_at timestamp, status int, body string"
COMMENT_DOCS = ("doc_id bigint, repo_id bigint, comments_url string, page int, fetched_at timestamp, "
                "status int, body string")
USER_DOCS = "doc_id bigint, login string, file_name string, fetched_at timestamp, status int, body string"
LISTING_PAGES = ("doc_id bigint, crawl_id bigint, repo_id bigint, page int, fetched_at timestamp, "
                 "status int, body string")

T0 = dt.datetime(2026, 7, 1, 0, 0, 0)


def at(minutes: int) -> dt.datetime:
    return T0 + dt.timedelta(minutes=minutes)


def reactions(total=0, plus=0, minus=0):
    return {"url": "u", "total_count": total, "+1": plus, "-1": minus, "laugh": 0, "hooray": 0,
            "confused": 0, "heart": 0, "rocket": 0, "eyes": 0}


def user(login):
    return None if login is None else {"login": login, "id": 1, "type": "User", "site_admin": False}


def issue(number, login="ann", title="Crash", body="text", labels=("bug",), state="open", comments=0,
          pr=False, pr_null=False, created="2024-01-02T03:04:05Z", updated="2024-02-02T03:04:05Z",
          repo="o/r", plus=0):
    o = {"url": f"https://api.tracker.example/repos/{repo}/issues/{number}",
         "comments_url": f"https://api.tracker.example/repos/{repo}/issues/{number}/comments",
         "id": 3_000_000_000 + number, "number": number, "title": title, "user": user(login),
         "labels": [{"id": i, "name": n} for i, n in enumerate(labels)] if labels is not None else None,
         "state": state, "comments": comments, "created_at": created, "updated_at": updated,
         "author_association": "NONE", "body": body, "reactions": reactions(plus, plus, 0)}
    if pr:
        o["pull_request"] = {"url": "x"}
    if pr_null:
        o["pull_request"] = None
    return json.dumps(o, indent=4, ensure_ascii=False)


def comment(cid, number, login="bob", body="hi", total=1, created="2024-03-01T00:00:00Z", repo="o/r",
            kind="issues", updated=None):
    return {"url": f"https://api.tracker.example/repos/{repo}/issues/comments/{cid}",
            "html_url": f"https://tracker.example/{repo}/{kind}/{number}#issuecomment-{cid}",
            "id": cid, "user": user(login), "created_at": created, "updated_at": updated or created,
            "body": body, "reactions": reactions(total, total, 0)}


def page(*comments):
    return json.dumps(list(comments), indent=4, ensure_ascii=False)


def profile(login, name=None, company=None, location=None, followers=3):
    return json.dumps({"login": login, "id": 7, "name": name, "company": company, "location": location,
                       "email": None, "followers": followers}, indent=4, ensure_ascii=False)


ERROR_BODY = json.dumps({"message": "API rate limit exceeded", "documentation_url": "https://docs.example",
                         "status": "403"}, indent=4)
