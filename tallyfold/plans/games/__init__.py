"""Jobs on game headers and box-score lines: the fact table, its audits and its reports."""
