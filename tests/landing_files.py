"""Write small JSON Lines files into a landing folder with increasing modification times."""

import json
import os
import time


def write_landed(landing, name, rows, rank):
    path = os.path.join(landing, name)
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path + ".tmp", "w", encoding="utf-8") as out:
        for seq, message in rows:
            out.write(json.dumps({"seq": seq, "message": message}, ensure_ascii=False) + "\n")
    stamp = time.time() - 10_000 + rank * 10
    os.utime(path + ".tmp", (stamp, stamp))
    os.replace(path + ".tmp", path)
    os.utime(path, (stamp, stamp))
    return path
