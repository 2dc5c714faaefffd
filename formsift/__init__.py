"""formsift: form-intake analytics on Spark.

Screens, validates, routes and settles newsletter signups, method submissions
with attachments and token-gated downloads, as DataFrame and Structured
Streaming jobs over request logs, recorded provider replies and the object
store export.
"""

__version__ = "0.1.0"
