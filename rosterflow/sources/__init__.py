"""Readers and writers: warehouse tables, survey pages, workbooks, delimited
text, ledgers, document stores and CRM outboxes."""
