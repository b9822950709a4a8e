"""DataFrame -> DataFrame operators of the relay: message path, admission,
subscribers and reports."""
