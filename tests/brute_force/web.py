import html
import re
from functools import cache
from urllib.parse import urljoin, urlsplit

from tests.brute_force.common import key_getter, group_by, table

_COMMENT_OR_SCRIPT = re.compile(
    r"<!--.*?-->|<script.*?</script>", re.DOTALL | re.IGNORECASE
)
_ANCHOR = re.compile(
    r"""<a\s(?:"[^"]*"|[^">])*?href=(?:"([^"]*)"|'([^']*)'|([^\s>]*))[^>]*>(.*?)</a>""",
    re.DOTALL | re.IGNORECASE,
)


@cache
def page_links(data_dir):
    links = []
    for page in table(data_dir, "web_responses"):
        if page["http_status"] == 200 and (page["content_type"] or "").startswith(
            "text/html"
        ):
            for pos, (*hrefs, inner) in enumerate(
                _ANCHOR.findall(_COMMENT_OR_SCRIPT.sub("<hidden>", page["body"] or ""))
            ):
                href = html.unescape("".join(hrefs)).strip()
                text = "".join(
                    html.unescape(fragment).strip()
                    for fragment in re.split("</?[a-zA-Z][^>]*>", inner)
                )
                link = {"page_url": page["url"], "pos": pos, "href": href}
                links.append(
                    link | {"url": urljoin(page["url"], href), "link_text": text}
                )
    return sorted(links, key=key_getter("page_url", "pos"))


def harvest_linked_files(data_dir):
    responses = {row["url"]: row for row in table(data_dir, "web_responses")}
    success_count = 0
    links = [
        link
        for link in page_links(data_dir)
        if all(part in link["href"].upper() for part in ("LIFETAB", ".CSV"))
    ]
    for url, (first_link, *_) in group_by(links, key_getter("url")).items():
        response = responses.get(url.split("#")[0], {})
        result = {"filename": "N/A", "size_bytes": 0, "upload_status": "FAILED"}
        if (response.get("http_status") or 400) < 400:
            success_count += 1
            filename = urlsplit(url).path.split("/")[-1]
            body = (response["body"] or "").encode()
            filename = filename if "." in filename else f"file_{success_count}.CSV"
            result = {
                "filename": filename,
                "size_bytes": len(body),
                "upload_status": "OK",
                "body": body,
            }
        yield first_link | result | {"file_type": ".CSV"}


def link_crawl_depth(data_dir):
    statuses = {
        row["url"]: row["http_status"] for row in table(data_dir, "web_responses")
    }
    links_by_page = group_by(page_links(data_dir), key_getter("page_url"))
    depths = {url: 0 for url in statuses if url.endswith("/index.html")}
    queue = list(depths)
    for page_url in queue:
        for url in (link["url"].split("#")[0] for link in links_by_page[page_url]):
            if url.startswith(("http://", "https://")) and url not in depths:
                depths[url] = depths[page_url] + 1
                queue.append(url)
    return [
        {"url": url, "depth": depth, "http_status": statuses.get(url)}
        for url, depth in depths.items()
    ]
