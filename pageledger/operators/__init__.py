"""DataFrame-to-DataFrame operators over beacons, page views and rollups."""
