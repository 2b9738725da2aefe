"""Readers and writers: the message log (landing folder or broker), MQTT landings, readings and the point store."""
