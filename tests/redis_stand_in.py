"""The part of the ``redis`` package that the connector uses, on one file for each key, so that tasks in other processes see the same server.

The host of an address is the server's folder. The nodes of a cluster are the folders whose names begin like the given one's, up to the dash.
"""

import fnmatch
import os
import pathlib
import re
import uuid
import zlib

SLOTS = 16384


class Pipeline:
    def __init__(self, client):
        self.client, self.commands = client, []

    def set(self, key, value):
        self.commands.append(("set", key, value))

    def get(self, key):
        self.commands.append(("get", key, None))

    def delete(self, key):
        self.commands.append(("delete", key, None))

    def execute(self):
        commands, self.commands = self.commands, []
        return self.client.run(commands)


def _name(key):
    return (key if isinstance(key, bytes) else key.encode()).hex() + ".key"


class Redis:
    def __init__(self, host, port=6379, db=0):
        self.folder, self.id = pathlib.Path(host), uuid.uuid4().hex

    def pipeline(self, transaction=True):
        return Pipeline(self)

    def _node(self, key):
        return self.folder

    def run(self, commands):
        with open(self.folder / f"{self.id}.calls", "a") as log:
            log.write(f"{len(commands)}\n")
        results = []
        for command, key, value in commands:
            path = self._node(key) / _name(key)
            if command == "set":
                part = path.with_suffix(f".{self.id}")
                part.write_bytes(value.encode())
                os.replace(part, path)
            results.append(path.read_bytes() if command == "get" and path.exists() else None)
            if command == "delete" and path.exists():
                path.unlink()
        return results

    def _keys(self):
        return [bytes.fromhex(path.stem) for path in self.folder.glob("*.key")]

    def scan_iter(self, match, count):
        pattern = re.sub(r"\\\\(.)", lambda m: f"[{m[1]}]", match)
        return (key for key in self._keys() if fnmatch.fnmatchcase(key.decode(), pattern))

    def execute_command(self, name, slot, count=None):
        keys = [key for key in self._keys() if zlib.crc32(key) % SLOTS == slot]
        return len(keys) if name == "CLUSTER COUNTKEYSINSLOT" else keys[:count]

    def close(self):
        pass


class RedisCluster(Redis):
    def _node(self, key):
        nodes = sorted(path for path in self.folder.parent.iterdir() if path.name.split("-")[0] == self.folder.name.split("-")[0])
        key = key if isinstance(key, bytes) else key.encode()
        return nodes[zlib.crc32(key) % SLOTS * len(nodes) // SLOTS]
