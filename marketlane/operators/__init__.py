"""DataFrame operators over the shop tables and request logs."""
