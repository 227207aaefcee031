"""Analysis tables and the jobs that build and publish them.

``build_*`` functions define a table as a DataFrame, and ``publish_*`` functions are the jobs that write it. The
function named after a table runs its job on an export directory and returns the stored rows.
"""
