"""DataFrame -> DataFrame operators. The stateless ones serve tables and streams alike."""
