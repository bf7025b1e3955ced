"""Small files and folders on the shared file system, from Spark's driver or its workers."""

from __future__ import annotations

from pyarrow import fs


def file_system(path: str) -> tuple[fs.FileSystem, str]:
    """The file system of a path or URI as Spark names it, and the path there."""
    scheme, colon, rest = path.partition(":")
    if colon and scheme in ("s3a", "s3n"):
        path = "s3:" + rest
    elif scheme == "file":
        path = "/" + rest.lstrip("/")
    return fs.FileSystem.from_uri(path)


def names_in(path: str) -> list[str]:
    """Sorted names of what a folder holds; none if there is no such folder."""
    disk, place = file_system(path)
    return sorted(f.base_name for f in disk.get_file_info(fs.FileSelector(place, allow_not_found=True)))


def files_below(path: str) -> list[str]:
    """Sorted places, relative to ``path``, of all files in it and in its folders, without hidden ones."""
    disk, place = file_system(path.rstrip("/"))
    found = disk.get_file_info(fs.FileSelector(place, allow_not_found=True, recursive=True))
    names = [f.path[len(place) :].lstrip("/") for f in found if f.type == fs.FileType.File]
    return sorted(n for n in names if not any(part[0] in "._" for part in n.split("/")))


def read_text(path: str) -> str:
    disk, place = file_system(path)
    with disk.open_input_stream(place) as f:
        return f.read().decode()


def write_text(path: str, text: str) -> None:
    """Writes a file under another name first, so that it's there whole or not at all. Its folder is made if need be."""
    disk, place = file_system(path)
    folder, _, name = place.rpartition("/")
    disk.create_dir(folder, recursive=True)
    with disk.open_output_stream(f"{folder}/_{name}") as f:
        f.write(text.encode())
    disk.move(f"{folder}/_{name}", place)
