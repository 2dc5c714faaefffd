"""Column expressions shared by the jobs: JavaScript string and number rules
re-expressed with Spark's built-in functions, so they stay in generated code."""

from formsift.functions.jsonish import js_text, js_truthy, parse_json_strict
from formsift.functions.text import (WS, base_name, email_ok, html_escape, initials, js_number, js_trim,
                                     kilobytes, pdf_name, query_param, safe_name, too_large, uri_encode,
                                     url_component_decode, url_origin)

__all__ = ["WS", "base_name", "email_ok", "html_escape", "initials", "js_number", "js_text", "js_trim",
           "js_truthy", "kilobytes", "parse_json_strict", "pdf_name", "query_param", "safe_name", "too_large",
           "uri_encode", "url_component_decode", "url_origin"]
