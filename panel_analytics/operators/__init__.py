"""DataFrame operators over the income panel.

Every operator takes a DataFrame and returns a lazy DataFrame; nothing is
collected to the driver except scalar subquery results Spark evaluates itself.
"""
