"""Jobs that build the cumulative player dimension and its SCD2 history from season reports."""
