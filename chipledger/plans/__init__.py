"""Report plans and jobs over a folder of source tables.

``reports`` holds side-effect-free reports, ``jobs`` the ones that write
(ingest, booking intake, outboxes), ``pages`` the combined page reports and
``params`` the parameters of the standard report run.
"""
